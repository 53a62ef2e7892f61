-- The accepted passenger records, typed.
SELECT line_id,
       try_cast(fields[1] AS BIGINT) AS passenger_id,
       try_cast(fields[2] AS INT) AS survived,
       try_cast(fields[3] AS INT) AS pclass,
       fields[4] AS full_name,
       fields[5] AS sex,
       try_cast(fields[6] AS DOUBLE) AS age,
       try_cast(fields[7] AS INT) AS sibsp,
       try_cast(fields[8] AS INT) AS parch,
       fields[9] AS ticket,
       try_cast(fields[10] AS DOUBLE) AS fare,
       fields[11] AS cabin,
       fields[12] AS embarked
FROM ${checked_records}
WHERE feed = 'passengers' AND reason IS NULL
