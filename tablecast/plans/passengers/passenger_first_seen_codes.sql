-- The values of each text column, numbered in order of first appearance.
SELECT column_name, category,
       row_number() OVER (PARTITION BY column_name ORDER BY min(passenger_id)) - 1 AS code,
       min(passenger_id) AS first_passenger_id,
       count(*) AS row_count
FROM ${passenger_texts}
WHERE source = 'known'
GROUP BY column_name, category
