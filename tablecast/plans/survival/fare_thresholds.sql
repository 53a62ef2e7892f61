-- The survivors and others at or above each distinct fare, after a point above all fares.
WITH steps AS (
    SELECT fare AS threshold, count(*) FILTER (survived = 1) AS positives,
           count(*) FILTER (survived <> 1) AS negatives
    FROM passengers
    WHERE NOT isnan(fare)
    GROUP BY fare
    UNION ALL
    SELECT NULL, 0, 0
)
SELECT row_number() OVER descending - 1 AS point_no, threshold, positives, negatives,
       (sum(positives) OVER descending)::BIGINT AS true_positives,
       (sum(negatives) OVER descending)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(sum(negatives) OVER (), 0) AS false_positive_rate
FROM steps
WINDOW descending AS (ORDER BY threshold DESC NULLS FIRST)
