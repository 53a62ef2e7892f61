-- Lead days and reserved guests per booking system, store and visit day.
SELECT source, air_store_id, visit_date,
       coalesce(sum(lead_days), 0)::BIGINT AS reserve_datetime_diff,
       coalesce(sum(reserve_visitors), 0)::BIGINT AS reserve_visitors
FROM ${reservation_lead_times}
WHERE visit_date IS NOT NULL
GROUP BY ALL
