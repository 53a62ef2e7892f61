-- One count per store and day: the latest delivered one, or else the largest in the history.
WITH known AS (
    SELECT air_store_id, visit_date, max(visitors) AS old_count, true AS was_known
    FROM air_visit_data
    GROUP BY air_store_id, visit_date
), winners AS (
    SELECT fields[1] AS air_store_id, try_cast(fields[2] AS DATE) AS visit_date,
           try_cast(fields[3] AS BIGINT) AS new_count, line_id
    FROM ${checked_records}
    WHERE feed = 'air_visit_data' AND reason IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY air_store_id, visit_date ORDER BY landed_at DESC, line_id DESC)
)
SELECT air_store_id, visit_date,
       CASE WHEN line_id IS NULL THEN old_count ELSE new_count END AS visitors,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN was_known THEN 'updated' ELSE 'inserted' END
           AS change_type,
       line_id
FROM known FULL JOIN winners USING (air_store_id, visit_date)
