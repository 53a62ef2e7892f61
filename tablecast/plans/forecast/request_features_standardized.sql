-- The request features as z-scores of the history.
WITH scaler AS (
    SELECT list(mean_value ORDER BY feature_position) AS means,
           list(coalesce(nullif(deviation, 0), 1) ORDER BY feature_position) AS divisors
    FROM ${forecast_feature_scaler}
), requests AS (
    SELECT *, (SELECT means FROM scaler) AS m, (SELECT divisors FROM scaler) AS s
    FROM ${forecast_request_features}
)
SELECT id,
       (dow - m[1]) / s[1] AS dow,
       (year - m[2]) / s[2] AS year,
       (month - m[3]) / s[3] AS month,
       (min_visitors - m[4]) / s[4] AS min_visitors,
       (mean_visitors - m[5]) / s[5] AS mean_visitors,
       (median_visitors - m[6]) / s[6] AS median_visitors,
       (max_visitors - m[7]) / s[7] AS max_visitors,
       (count_observations - m[8]) / s[8] AS count_observations,
       (genre_code - m[9]) / s[9] AS genre_code,
       (area_code - m[10]) / s[10] AS area_code,
       (latitude - m[11]) / s[11] AS latitude,
       (longitude - m[12]) / s[12] AS longitude,
       (reserve_datetime_diff_x - m[13]) / s[13] AS reserve_datetime_diff_x,
       (reserve_visitors_x - m[14]) / s[14] AS reserve_visitors_x,
       (reserve_datetime_diff_y - m[15]) / s[15] AS reserve_datetime_diff_y,
       (reserve_visitors_y - m[16]) / s[16] AS reserve_visitors_y
FROM requests
