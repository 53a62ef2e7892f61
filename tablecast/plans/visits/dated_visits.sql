-- Visit rows with their weekday, and whether a 39-day backtest may know of them.
SELECT air_store_id, visit_date, visitors, (isodow(visit_date) - 1)::INT AS dow,
       visit_date <= max(visit_date) OVER () - 39 AS is_known
FROM air_visit_data
