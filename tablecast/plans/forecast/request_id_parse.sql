-- Request ids split into store, date and calendar parts.
WITH pieces AS (
    SELECT id, string_split(id, '_') AS piece,
           CASE WHEN regexp_full_match(piece[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND piece[3] >= '0001'
                THEN try_cast(piece[3] AS DATE)
           END AS visit_date
    FROM sample_submission
)
SELECT id, visit_date IS NOT NULL AS is_valid,
       CASE WHEN is_valid THEN piece[1] || '_' || piece[2] END AS air_store_id,
       visit_date,
       (isodow(visit_date) - 1)::INT AS dow,
       year(visit_date)::INT AS year,
       month(visit_date)::INT AS month
FROM pieces
