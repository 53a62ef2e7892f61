-- The four weekday statistics as forecasts, scored over five consecutive folds.
WITH folded AS (
    SELECT *, ntile(5) OVER (ORDER BY visit_date, air_store_id, visitors) - 1 AS fold
    FROM ${dated_visits}
    WHERE visitors >= 0
), training AS (
    SELECT * FROM (
        SELECT air_store_id, dow, visitors, fold AS origin, unnest(range(5)) AS fold FROM folded
    )
    WHERE origin <> fold
), summary AS (
    SELECT air_store_id, dow, fold,
           [min(visitors), avg(visitors), median(visitors), max(visitors)]::DOUBLE[] AS forecasts
    FROM training
    GROUP BY ALL
), overall AS (
    SELECT fold, avg(visitors) AS overall_mean FROM training GROUP BY fold
), scores AS (
    SELECT candidate, fold, -avg((visitors - coalesce(forecast, overall_mean)) ** 2) AS score
    FROM (
        SELECT fold, visitors, overall_mean, unnest(forecasts) AS forecast,
               unnest(['min', 'mean', 'median', 'max']) AS candidate
        FROM folded JOIN overall USING (fold) LEFT JOIN summary USING (air_store_id, dow, fold)
    )
    GROUP BY ALL
)
SELECT candidate, avg(score) AS mean_score, stddev_pop(score) AS std_score,
       (row_number() OVER (ORDER BY round(avg(score), 9) DESC, candidate))::INT AS score_rank
FROM scores
GROUP BY candidate
