-- The model features of the known passengers.
SELECT * EXCLUDE (source) FROM ${preprocessed_passengers} WHERE source = 'known'
