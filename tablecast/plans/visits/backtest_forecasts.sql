-- The counts of the last 39 days with the squared errors of the earlier weekday mean.
SELECT air_store_id, visit_date, forecast,
       (visitors - forecast) ** 2 AS squared_error,
       (ln(1 + visitors) - ln(1 + forecast)) ** 2 AS squared_log_error
FROM (
    SELECT *, avg(visitors) FILTER (is_known) OVER (PARTITION BY air_store_id, dow) AS forecast
    FROM ${dated_visits}
    WHERE visitors >= 0
)
WHERE NOT is_known
