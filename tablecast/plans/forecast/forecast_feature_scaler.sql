-- Mean, population deviation and range of each feature over the history.
WITH stacked AS (
    UNPIVOT (
        SELECT COLUMNS(* EXCLUDE (air_store_id, visit_date, visitors, label))::DOUBLE
        FROM ${forecast_history_features}
    ) ON COLUMNS(*) INTO NAME feature VALUE x
), features AS (
    SELECT unnest(range(16))::INT AS feature_position, unnest([
        'dow', 'year', 'month', 'min_visitors', 'mean_visitors', 'median_visitors',
        'max_visitors', 'count_observations', 'genre_code', 'area_code', 'latitude', 'longitude',
        'reserve_datetime_diff_x', 'reserve_visitors_x',
        'reserve_datetime_diff_y', 'reserve_visitors_y'
    ]) AS feature
)
SELECT feature, feature_position,
       count(x) AS row_count,
       CASE WHEN min(x) = max(x) THEN min(x) ELSE avg(x) END AS mean_value,
       CASE WHEN min(x) = max(x) THEN 0 ELSE stddev_pop(x) END AS deviation,
       min(x) AS min_value,
       max(x) AS max_value
FROM features LEFT JOIN stacked USING (feature)
GROUP BY feature, feature_position
