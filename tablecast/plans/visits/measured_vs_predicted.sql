-- Every count against its weekday median, with the ends of the identity line.
SELECT air_store_id, visit_date, visitors AS measured,
       (median(visitors) OVER (PARTITION BY air_store_id, dow))::DOUBLE AS predicted,
       measured - predicted AS residual,
       min(visitors) OVER () AS line_min,
       max(visitors) OVER () AS line_max
FROM ${dated_visits}
WHERE visitors >= 0
