-- Age and fare, scaled by the ranges of the known passengers.
WITH everyone AS ${all_passengers},
known AS (FROM everyone WHERE source = 'known')
SELECT source, passenger_id,
       (age - (SELECT min(age) FROM known))
           / (SELECT coalesce(nullif(max(age) - min(age), 0), 1) FROM known) AS age_scaled,
       (fare - (SELECT min(fare) FROM known))
           / (SELECT coalesce(nullif(max(fare) - min(fare), 0), 1) FROM known) AS fare_scaled
FROM everyone
