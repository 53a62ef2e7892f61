-- Errors of the weekday mean over the history, on raw counts and on the log scale.
WITH scored AS (
    SELECT visitors::DOUBLE AS measured,
           avg(visitors) OVER (PARTITION BY air_store_id, dow) AS forecast
    FROM ${dated_visits}
    WHERE visitors >= 0
), scales AS (
    SELECT 'raw' AS scale_name, count(*) AS row_count, avg((measured - forecast) ** 2) AS mse,
           var_pop(measured) AS spread
    FROM scored
    UNION ALL
    SELECT 'log', count(*), avg((ln(1 + measured) - ln(1 + forecast)) ** 2),
           var_pop(ln(1 + measured))
    FROM scored
)
SELECT scale_name, row_count, mse, sqrt(mse) AS rmse, 1 - mse / nullif(spread, 0) AS r_squared
FROM scales
