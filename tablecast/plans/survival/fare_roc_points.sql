-- The ROC curve of fare, without inner points whose step equals the next one.
WITH corners AS (
    FROM ${fare_thresholds}
    WINDOW along AS (ORDER BY point_no)
    QUALIFY point_no <= 1
         OR positives IS DISTINCT FROM lead(positives) OVER along
         OR negatives IS DISTINCT FROM lead(negatives) OVER along
)
SELECT row_number() OVER (ORDER BY corners.point_no) - 1 AS point_no, threshold,
       true_positives, false_positives, true_positive_rate, false_positive_rate
FROM corners
