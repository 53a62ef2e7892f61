-- All passengers with their name's length and title, as written and with rare titles merged.
SELECT *,
       len(string_split(full_name, ' '))::INT AS name_tokens,
       regexp_extract_all(full_name, ', ([^.]*)\.', 1)[1] AS raw_title,
       CASE WHEN raw_title = 'Jonkheer' THEN 'Master'
            WHEN raw_title IN ('Ms', 'Mlle') THEN 'Miss'
            WHEN raw_title = 'Mme' THEN 'Mrs'
            WHEN raw_title IN ('Capt', 'Don', 'Major', 'Col') THEN 'Sir'
            WHEN raw_title IN ('Dona', 'the Countess') THEN 'Lady'
            ELSE raw_title
       END AS title
FROM ${all_passengers}
