-- The daily reservation totals with the delivered bookings added.
WITH delivered AS ${reservation_csv_load},
translated AS (
    SELECT store_id AS air_store_id, * FROM delivered WHERE source = 'air'
    UNION ALL
    SELECT air_store_id, delivered.*
    FROM delivered JOIN store_id_relation ON source = 'hpg' AND store_id = hpg_store_id
), amounts AS (
    SELECT *, 0 AS added FROM ${reservation_daily_rollup}
    UNION ALL
    SELECT source, air_store_id, visit_datetime::DATE,
           visit_datetime::DATE - reserve_datetime::DATE, reserve_visitors, 1
    FROM translated
    WHERE visit_datetime IS NOT NULL
)
SELECT source, air_store_id, visit_date,
       coalesce(sum(reserve_datetime_diff), 0)::BIGINT AS reserve_datetime_diff,
       coalesce(sum(reserve_visitors), 0)::BIGINT AS reserve_visitors,
       sum(added)::BIGINT AS added_reservations
FROM amounts
GROUP BY ALL
