-- The 2,000 earliest visit rows.
SELECT row_number() OVER (ORDER BY visit_date, air_store_id, visitors NULLS LAST) - 1 AS row_no,
       air_store_id, visit_date, visitors
FROM air_visit_data
QUALIFY row_no < 2000
