-- The precision-recall curve of fare as a score of survival.
SELECT point_no, threshold, true_positives, false_positives,
       CASE WHEN point_no = 0 THEN 1
            ELSE true_positives / (true_positives + false_positives) END AS precision_value,
       CASE WHEN point_no = 0 THEN 0 ELSE true_positive_rate END AS recall_value
FROM ${fare_thresholds}
