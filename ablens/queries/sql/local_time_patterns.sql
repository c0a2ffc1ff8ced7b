SELECT arm, (isodow(clock) - 1)::INTEGER AS weekday_no, (hour(clock) // 3 * 3)::INTEGER AS band_start,
       isodow(clock) >= 5 AS is_weekend, count(order_id) AS orders, avg(money) AS avg_amount
FROM (SELECT *, timezone('America/Sao_Paulo', timezone('UTC', ordered_at)) AS clock FROM facts)
WHERE clock IS NOT NULL
GROUP BY 1, 2, 3, 4
