-- Holiday, weekday code and summed lead time powers of every known or requested store and day.
WITH powers AS (
    SELECT source, air_store_id, visit_date,
           coalesce(sum(lead_power_2), 0) AS power_2, coalesce(sum(lead_power_3), 0) AS power_3
    FROM ${reservation_lead_times}
    GROUP BY ALL
)
SELECT air_store_id, visit_date,
       coalesce(holiday_flg, -1) AS holiday_flg,
       coalesce(day_of_week_code, -1) AS day_of_week_code,
       coalesce(air.power_2, -1) AS lead_power_2_x,
       coalesce(air.power_3, -1) AS lead_power_3_x,
       coalesce(hpg.power_2, -1) AS lead_power_2_y,
       coalesce(hpg.power_3, -1) AS lead_power_3_y
FROM ${forecast_days}
LEFT JOIN ${coded_calendar} USING (visit_date)
LEFT JOIN (FROM powers WHERE source = 'air') air USING (air_store_id, visit_date)
LEFT JOIN (FROM powers WHERE source = 'hpg') hpg USING (air_store_id, visit_date)
