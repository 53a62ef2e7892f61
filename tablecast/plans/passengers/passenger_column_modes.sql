-- The most frequent value and the distinct count of nine columns.
WITH stacked AS (
    SELECT source, column_name, number FROM (
        UNPIVOT (
            SELECT source, COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE
            FROM ${all_passengers}
        ) ON COLUMNS(* EXCLUDE (source)) INTO NAME column_name VALUE number
    )
    UNION ALL BY NAME
    SELECT source, column_name, category FROM ${passenger_texts}
), modes AS (
    SELECT column_name, number, category, count(*) AS frequency,
           count(*) OVER (PARTITION BY column_name) AS kinds
    FROM stacked
    WHERE source = 'known'
    GROUP BY column_name, number, category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name ORDER BY frequency DESC, number, category)
)
SELECT column_name, number AS mode_number, category AS mode_text,
       coalesce(frequency, 0) AS mode_count, coalesce(kinds, 0) AS distinct_count
FROM (
    SELECT unnest(['pclass', 'age', 'sibsp', 'parch', 'fare', 'sex', 'ticket', 'cabin', 'embarked'])
) listed (column_name)
LEFT JOIN modes USING (column_name)
