SELECT customer_id, arm, count(order_id) AS orders, sum(money)::DOUBLE AS revenue,
       (count(order_id) > 1)::INTEGER AS is_repeat, min(ordered_at) AS first_at, max(ordered_at) AS last_at,
       avg(gap_days) AS avg_gap_days
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id, arm ORDER BY ordered_at) AS gap_days
    FROM facts
)
GROUP BY customer_id, arm
