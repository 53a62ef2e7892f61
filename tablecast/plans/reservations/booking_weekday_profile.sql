-- Lead time statistics for all seven weekdays of every hpg store.
WITH grid AS (
    SELECT hpg_store_id, unnest(range(7))::INT AS dow
    FROM (SELECT DISTINCT hpg_store_id FROM hpg_reserve)
), leads AS (
    SELECT hpg_store_id, isodow(visit_datetime) - 1 AS dow,
           (visit_datetime::DATE - reserve_datetime::DATE)::INT AS days
    FROM hpg_reserve
), summary AS (
    SELECT hpg_store_id, dow, min(days) AS min_lead, avg(days) AS mean_lead,
           median(days)::DOUBLE AS median_lead, max(days) AS max_lead,
           count(days) AS count_observations
    FROM leads
    GROUP BY ALL
)
SELECT * FROM grid LEFT JOIN summary USING (hpg_store_id, dow)
