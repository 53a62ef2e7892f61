-- Every store and day of the history or of a valid request, once.
SELECT air_store_id, visit_date FROM air_visit_data
UNION
SELECT air_store_id, visit_date FROM ${request_id_parse} WHERE is_valid
