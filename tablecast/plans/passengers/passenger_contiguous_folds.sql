-- Five consecutive folds in id order.
SELECT passenger_id,
       row_number() OVER (ORDER BY passenger_id) - 1 AS row_no,
       (ntile(5) OVER (ORDER BY passenger_id) - 1)::INT AS fold
FROM passengers
