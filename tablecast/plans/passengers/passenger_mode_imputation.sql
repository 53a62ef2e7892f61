-- Age, cabin and port, filled with the modes of the known passengers.
WITH modes AS ${passenger_column_modes},
filled AS (
    SELECT source, passenger_id,
           (age IS NULL)::INT + (cabin IS NULL)::INT + (embarked IS NULL)::INT AS gaps,
           coalesce(age, (SELECT mode_number FROM modes WHERE column_name = 'age')) AS age,
           coalesce(cabin, (SELECT mode_text FROM modes WHERE column_name = 'cabin')) AS cabin,
           coalesce(embarked, (SELECT mode_text FROM modes WHERE column_name = 'embarked'))
               AS embarked
    FROM ${all_passengers}
)
SELECT * EXCLUDE (gaps),
       gaps - (age IS NULL)::INT - (cabin IS NULL)::INT - (embarked IS NULL)::INT AS filled_count
FROM filled
