-- Known and new passengers together, with NaN turned into null.
SELECT * REPLACE (
    CASE WHEN NOT isnan(age) THEN age END AS age,
    CASE WHEN NOT isnan(fare) THEN fare END AS fare
)
FROM (
    SELECT 'known' AS source, * FROM passengers
    UNION ALL BY NAME
    SELECT 'new' AS source, * FROM new_passengers
)
