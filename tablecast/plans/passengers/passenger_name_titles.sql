-- The name length and title of every known passenger.
SELECT passenger_id, name_tokens, raw_title, title
FROM ${titled_passengers}
WHERE source = 'known'
