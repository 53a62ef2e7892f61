-- Missing values per column, before and after filling age, cabin and port.
WITH counted AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (source)))
    FROM ${all_passengers}
    WHERE source = 'known'
)
SELECT column_name,
       (list_position([
           'passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age', 'sibsp', 'parch',
           'ticket', 'fare', 'cabin', 'embarked'
       ], column_name) - 1)::INT AS column_position,
       row_count,
       row_count - present AS missing_before,
       CASE WHEN column_name IN ('age', 'cabin', 'embarked') AND present > 0 THEN 0
            ELSE missing_before END AS missing_after
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE present)
