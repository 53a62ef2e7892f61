-- Each store's weekday statistics once every count has arrived.
SELECT air_store_id, dow, min(visitors) AS min_visitors, avg(visitors) AS mean_visitors,
       median(visitors)::DOUBLE AS median_visitors, max(visitors) AS max_visitors,
       count(visitors) AS count_observations, max(visit_date) AS last_visit_date
FROM ${dated_visits}
GROUP BY ALL
