SELECT arm, count(*) AS amount_count, min(amount) AS min_value, avg(money) AS mean_value,
       list(amount ORDER BY amount)[(50 * count(*) + 99) // 100] AS p50,
       list(amount ORDER BY amount)[(95 * count(*) + 99) // 100] AS p95,
       max(amount) AS max_value
FROM facts
WHERE amount IS NOT NULL
GROUP BY ROLLUP (arm)
HAVING count(*) > 0
