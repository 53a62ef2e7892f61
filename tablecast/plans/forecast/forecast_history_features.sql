-- Every visit row with its log label and its features.
SELECT air_store_id, visit_date, visitors,
       CASE WHEN visitors >= 0 THEN ln(1 + visitors) END AS label,
       features.* EXCLUDE (air_store_id, visit_date)
FROM air_visit_data JOIN ${store_day_features} features USING (air_store_id, visit_date)
