-- The sixteen features of every known or requested store and day.
WITH totals AS ${reservation_daily_rollup},
days AS (SELECT *, (isodow(visit_date) - 1)::INT AS dow FROM ${forecast_days})
SELECT air_store_id, visit_date, dow,
       year(visit_date)::INT AS year,
       month(visit_date)::INT AS month,
       coalesce(min_visitors, -1) AS min_visitors,
       coalesce(mean_visitors, -1)::FLOAT AS mean_visitors,
       coalesce(median_visitors, -1)::FLOAT AS median_visitors,
       coalesce(max_visitors, -1) AS max_visitors,
       coalesce(count_observations, -1) AS count_observations,
       coalesce(genre_code, -1) AS genre_code,
       coalesce(area_code, -1) AS area_code,
       coalesce(latitude, -1)::FLOAT AS latitude,
       coalesce(longitude, -1)::FLOAT AS longitude,
       coalesce(air.reserve_datetime_diff, -1) AS reserve_datetime_diff_x,
       coalesce(air.reserve_visitors, -1) AS reserve_visitors_x,
       coalesce(hpg.reserve_datetime_diff, -1) AS reserve_datetime_diff_y,
       coalesce(hpg.reserve_visitors, -1) AS reserve_visitors_y
FROM days
LEFT JOIN ${store_weekday_profile} USING (air_store_id, dow)
LEFT JOIN (FROM totals WHERE source = 'air') air USING (air_store_id, visit_date)
LEFT JOIN (FROM totals WHERE source = 'hpg') hpg USING (air_store_id, visit_date)
