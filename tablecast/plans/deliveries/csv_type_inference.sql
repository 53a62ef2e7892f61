-- The narrowest type of every column of every delivered file.
WITH lines AS ${split_lines},
cells AS (
    SELECT file_name, line_no, line_id, len(fields) AS width, unnest(fields) AS field,
           unnest(range(len(fields)))::INT AS column_position
    FROM lines
), headers AS (
    SELECT file_name, width, column_position, field AS column_name
    FROM cells
    WHERE line_id IN (SELECT min(line_id) FROM csv_lines WHERE line_no = 1 GROUP BY file_name)
)
SELECT file_name, column_position, column_name,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+'))
                AND count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
       END AS inferred_type,
       count(field) AS value_count,
       count(line_id) - count(field) AS null_count
FROM headers LEFT JOIN (FROM cells WHERE line_no > 1) USING (file_name, width, column_position)
GROUP BY file_name, column_position, column_name
