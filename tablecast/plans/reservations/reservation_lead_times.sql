-- Both systems' reservations under air store ids, with the lead time and two powers of it.
WITH bookings AS (
    SELECT 'air' AS source, air_store_id, visit_datetime, reserve_datetime, reserve_visitors
    FROM air_reserve
    UNION ALL
    SELECT 'hpg', air_store_id, visit_datetime, reserve_datetime, reserve_visitors
    FROM hpg_reserve JOIN store_id_relation USING (hpg_store_id)
)
SELECT source, air_store_id,
       visit_datetime::DATE AS visit_date,
       reserve_datetime::DATE AS reserve_date,
       reserve_visitors,
       (visit_date - reserve_date)::INT AS lead_days,
       CASE WHEN lead_days >= 0 THEN pow(lead_days, 2.1) END AS lead_power_2,
       CASE WHEN lead_days >= 0 THEN pow(lead_days, 3.2) END AS lead_power_3
FROM bookings
