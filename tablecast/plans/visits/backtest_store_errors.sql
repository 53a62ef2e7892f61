-- Backtest errors per store, ranked from the worst.
WITH errors AS (
    SELECT air_store_id, count(forecast) AS scored_rows,
           count(*) - count(forecast) AS unscored_rows,
           sqrt(avg(squared_error)) AS rmse, sqrt(avg(squared_log_error)) AS rmsle
    FROM ${backtest_forecasts}
    GROUP BY air_store_id
)
SELECT *,
       CASE WHEN rmsle IS NOT NULL
            THEN row_number() OVER (ORDER BY round(rmsle, 9) DESC NULLS LAST, air_store_id)
       END AS error_rank
FROM errors
