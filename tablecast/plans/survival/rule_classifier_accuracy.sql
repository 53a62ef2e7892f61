-- Accuracy of the majority rule by sex and class, per fold and split.
WITH placed AS (
    SELECT sex, pclass, (survived = 1)::INT AS label, fold AS own_fold,
           unnest(range(5)) AS fold
    FROM passengers JOIN ${passenger_contiguous_folds} USING (passenger_id)
), scored AS (
    SELECT fold, CASE WHEN own_fold = fold THEN 'test' ELSE 'train' END AS split, label,
           avg(label) FILTER (own_fold <> fold) OVER (PARTITION BY fold, sex, pclass) AS share
    FROM placed
), sides AS (
    SELECT fold::INT AS fold, unnest(['train', 'test']) AS split FROM range(5) folds (fold)
)
SELECT fold, split, count(label) AS row_count,
       count(*) FILTER (label = coalesce(share > 0.5, false)::INT) AS correct_rows,
       correct_rows / nullif(row_count, 0) AS accuracy
FROM sides LEFT JOIN scored USING (fold, split)
GROUP BY fold, split
