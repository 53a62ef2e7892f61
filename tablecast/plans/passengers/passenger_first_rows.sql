-- The six passengers who registered first.
SELECT row_number() OVER (ORDER BY passenger_id) - 1 AS row_no, *
FROM passengers
QUALIFY row_no < 6
