-- Every valid request with its features.
SELECT id, features.*
FROM ${request_id_parse} JOIN ${store_day_features} features USING (air_store_id, visit_date)
