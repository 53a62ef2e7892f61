-- Weekday means as text with three decimals, rounded half to even in whole-number arithmetic.
WITH sums AS (
    SELECT air_store_id, dow, sum(visitors) AS total, count(visitors) AS observations
    FROM ${dated_visits}
    WHERE visitors IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT air_store_id, dow, total,
           abs(total) * 1000 // observations AS below,
           2 * (abs(total) * 1000 % observations) - observations AS excess,
           below + (excess > 0 OR (excess = 0 AND below % 2 = 1))::INT AS thousandths
    FROM sums
)
SELECT id,
       CASE WHEN total < 0 AND thousandths > 0 THEN '-' ELSE '' END
           || (thousandths // 1000) || '.' || lpad((thousandths % 1000)::VARCHAR, 3, '0')
           AS visitors_text
FROM ${request_id_parse} LEFT JOIN means USING (air_store_id, dow)
WHERE is_valid
