-- Seven weekday rows for every requested store, with statistics, codes and coordinates.
WITH stores AS (
    SELECT air_store_id,
           CASE WHEN air_genre_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_genre_name NULLS LAST) - 1 END AS genre_code,
           CASE WHEN air_area_name IS NOT NULL
                THEN dense_rank() OVER (ORDER BY air_area_name NULLS LAST) - 1 END AS area_code,
           CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
           CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude
    FROM (SELECT DISTINCT air_store_id FROM ${request_id_parse} WHERE is_valid)
    LEFT JOIN air_store_info USING (air_store_id)
), summary AS (
    SELECT air_store_id, dow, min(visitors) AS min_visitors, avg(visitors) AS mean_visitors,
           median(visitors)::DOUBLE AS median_visitors, max(visitors) AS max_visitors,
           count(visitors) AS count_observations
    FROM ${dated_visits}
    GROUP BY ALL
)
SELECT air_store_id, dow, min_visitors, mean_visitors, median_visitors, max_visitors,
       count_observations, genre_code, area_code, latitude, longitude
FROM (SELECT *, unnest(range(7))::INT AS dow FROM stores)
LEFT JOIN summary USING (air_store_id, dow)
