-- What became of the lines of every file, once all have arrived.
SELECT feed, file_name, max(landed_at) AS landed_at, count(*) AS line_count,
       count(*) FILTER (line_no <= 1 OR line_text = '') AS skipped_lines,
       line_count - skipped_lines - count(reason) AS accepted_lines,
       count(reason) AS rejected_lines
FROM csv_lines LEFT JOIN (SELECT line_id, reason FROM ${csv_rejected_lines}) USING (line_id)
WHERE feed IN ('air_visit_data', 'air_reserve', 'hpg_reserve', 'passengers')
GROUP BY feed, file_name
