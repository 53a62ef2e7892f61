-- The calendar with its weekday names numbered in text order.
SELECT calendar_date AS visit_date, holiday_flg,
       (dense_rank() OVER (ORDER BY day_of_week) - 1)::INT AS day_of_week_code
FROM date_info
