-- The daily error of the weekday-mean forecast once every count has arrived.
SELECT visit_date, count(forecast) AS scored_rows, count(*) - count(forecast) AS unscored_rows,
       sqrt(avg(squared_error)) AS rmse, sqrt(avg(squared_log_error)) AS rmsle
FROM ${backtest_forecasts}
GROUP BY visit_date
