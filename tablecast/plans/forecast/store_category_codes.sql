-- Genres and areas of both booking systems, numbered in text order.
WITH stacked AS (
    SELECT 'air_genre_name' AS column_name, air_genre_name AS category FROM air_store_info
    UNION ALL SELECT 'air_area_name', air_area_name FROM air_store_info
    UNION ALL SELECT 'hpg_genre_name', hpg_genre_name FROM hpg_store_info
    UNION ALL SELECT 'hpg_area_name', hpg_area_name FROM hpg_store_info
)
SELECT column_name, category,
       row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
       count(*) AS store_count
FROM stacked
WHERE category IS NOT NULL
GROUP BY column_name, category
