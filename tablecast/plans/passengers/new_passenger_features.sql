-- The model features of the new passengers.
SELECT * EXCLUDE (source, survived) FROM ${preprocessed_passengers} WHERE source = 'new'
