-- The nine features as one array, with the label.
SELECT passenger_id,
       [pclass, sex_code, coalesce(age_scaled, -1), sibsp, parch, coalesce(fare_scaled, -1),
        cabin_code, embarked_code, title_code]::DOUBLE[] AS features,
       (survived = 1)::DOUBLE AS label
FROM ${passenger_features}
