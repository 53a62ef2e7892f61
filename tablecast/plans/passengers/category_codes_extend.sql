-- First-seen codes of the known passengers, continued with the values that only new ones have.
WITH firsts AS (
    SELECT column_name, category, min(passenger_id) AS first_id,
           min(passenger_id) FILTER (source = 'known') AS first_known_id
    FROM ${passenger_texts}
    GROUP BY ALL
)
SELECT column_name, category,
       row_number() OVER (
           PARTITION BY column_name ORDER BY first_known_id NULLS LAST, first_id) - 1 AS code,
       first_known_id IS NULL AS is_new
FROM firsts
