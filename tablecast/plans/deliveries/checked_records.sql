-- Every record of a known feed, with its first defect if it has one.
WITH layouts (feed, names, types) AS (
    VALUES
        ('air_visit_data', ['air_store_id', 'visit_date', 'visitors'], ['text', 'date', 'bigint']),
        ('air_reserve', ['air_store_id', 'visit_datetime', 'reserve_datetime', 'reserve_visitors'],
         ['text', 'time', 'time', 'bigint']),
        ('hpg_reserve', ['hpg_store_id', 'visit_datetime', 'reserve_datetime', 'reserve_visitors'],
         ['text', 'time', 'time', 'bigint']),
        ('passengers',
         ['passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age', 'sibsp', 'parch',
          'ticket', 'fare', 'cabin', 'embarked'],
         ['bigint', 'int', 'int', 'text', 'text', 'double', 'int', 'int',
          'text', 'double', 'text', 'text'])
), records AS (
    FROM ${split_lines} JOIN layouts USING (feed) WHERE line_no > 1
), cells AS (
    SELECT line_id, unnest(fields) AS field, unnest(names) AS name, unnest(types) AS kind,
           unnest(range(len(names))) AS place
    FROM records
    WHERE len(fields) = len(names)
), judged AS (
    SELECT *, CASE kind
        WHEN 'int' THEN regexp_full_match(field, '-?[0-9]+')
            AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(field, '-?[0-9]+')
            AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'double' THEN regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'date' THEN field >= '0001' AND len(field) = 10
            AND field IS NOT DISTINCT FROM strftime(try_cast(field AS DATE), '%Y-%m-%d')
        WHEN 'time' THEN field >= '0001' AND len(field) = 19
            AND field IS NOT DISTINCT FROM
                strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
    END AS fits
    FROM cells
), defects AS (
    SELECT line_id, true AS has_shape,
           arg_min(name, place) FILTER (field IS NULL AND (place = 0 OR name = 'visit_date'))
               AS empty_key,
           arg_min(name, place) FILTER (field IS NOT NULL AND NOT fits) AS misfit
    FROM judged
    GROUP BY line_id
)
SELECT records.* EXCLUDE (names, types),
       CASE WHEN has_shape IS NULL THEN 'bad_shape'
            WHEN empty_key IS NOT NULL THEN 'missing_key'
            WHEN misfit IS NOT NULL THEN 'bad_value'
       END AS reason,
       coalesce(empty_key, misfit) AS bad_column
FROM records LEFT JOIN defects USING (line_id)
