-- All passengers after the preprocessing that was fitted on the known ones.
WITH filled AS (
    SELECT *
    FROM (SELECT * EXCLUDE (age, cabin, embarked) FROM ${titled_passengers})
    JOIN ${passenger_mode_imputation} USING (source, passenger_id)
), known AS (
    FROM filled WHERE source = 'known'
), codes AS (
    SELECT name, category,
           row_number() OVER (PARTITION BY name ORDER BY min(passenger_id)) - 1 AS code
    FROM (UNPIVOT known ON sex, cabin, embarked, title INTO NAME name VALUE category)
    GROUP BY name, category
)
SELECT source, passenger_id, survived, name_tokens, pclass,
       coalesce((SELECT code FROM codes WHERE name = 'sex' AND category = sex), -1) AS sex_code,
       (age - (SELECT min(age) FROM known))
           / (SELECT coalesce(nullif(max(age) - min(age), 0), 1) FROM known) AS age_scaled,
       sibsp, parch,
       (fare - (SELECT min(fare) FROM known))
           / (SELECT coalesce(nullif(max(fare) - min(fare), 0), 1) FROM known) AS fare_scaled,
       coalesce((SELECT code FROM codes WHERE name = 'cabin' AND category = cabin), -1)
           AS cabin_code,
       coalesce((SELECT code FROM codes WHERE name = 'embarked' AND category = embarked), -1)
           AS embarked_code,
       coalesce((SELECT code FROM codes WHERE name = 'title' AND category = title), -1)
           AS title_code
FROM filled
