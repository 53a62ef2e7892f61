-- The daily reservation totals once every booking has arrived.
SELECT source, air_store_id, visit_date, count(*) AS reservations,
       coalesce(sum(lead_days), 0)::BIGINT AS reserve_datetime_diff,
       coalesce(sum(reserve_visitors), 0)::BIGINT AS reserve_visitors
FROM ${reservation_lead_times}
WHERE visit_date IS NOT NULL
GROUP BY ALL
