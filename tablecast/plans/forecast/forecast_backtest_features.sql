-- Features of the last 39 days from the counts and bookings known before them.
WITH visits AS ${dated_visits},
summary AS (
    SELECT air_store_id, dow, min(visitors) AS lowest, avg(visitors) AS mean,
           median(visitors)::DOUBLE AS middle, max(visitors) AS highest, count(*) AS observations
    FROM visits
    WHERE is_known AND visitors IS NOT NULL
    GROUP BY ALL
), guests AS (
    SELECT air_store_id, visit_date,
           sum(reserve_visitors) FILTER (source = 'air') AS air,
           sum(reserve_visitors) FILTER (source = 'hpg') AS hpg
    FROM ${reservation_lead_times}
    WHERE reserve_date <= (SELECT max(visit_date) - 39 FROM air_visit_data)
    GROUP BY ALL
)
SELECT air_store_id, visit_date, visitors, dow,
       coalesce(lowest, -1) AS min_visitors,
       coalesce(mean, -1) AS mean_visitors,
       coalesce(middle, -1) AS median_visitors,
       coalesce(highest, -1) AS max_visitors,
       coalesce(observations, -1) AS count_observations,
       coalesce(air, -1)::BIGINT AS reserve_visitors_x,
       coalesce(hpg, -1)::BIGINT AS reserve_visitors_y
FROM visits
LEFT JOIN summary USING (air_store_id, dow)
LEFT JOIN guests USING (air_store_id, visit_date)
WHERE NOT is_known
