-- One row per passenger and non-null text value.
UNPIVOT (SELECT source, passenger_id, sex, ticket, cabin, embarked FROM ${all_passengers})
ON sex, ticket, cabin, embarked INTO NAME column_name VALUE category
