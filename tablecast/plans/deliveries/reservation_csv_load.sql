-- The accepted reservation records of both booking systems, typed.
SELECT line_id, feed[:3] AS source, fields[1] AS store_id,
       try_cast(fields[2] AS TIMESTAMP) AS visit_datetime,
       try_cast(fields[3] AS TIMESTAMP) AS reserve_datetime,
       try_cast(fields[4] AS BIGINT) AS reserve_visitors
FROM ${checked_records}
WHERE feed IN ('air_reserve', 'hpg_reserve') AND reason IS NULL
