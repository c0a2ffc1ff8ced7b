SELECT order_id, customer_id, arm, ordered_at,
       lag(ordered_at) OVER sequence AS previous_at,
       (order_date - lag(order_date) OVER sequence)::INTEGER AS gap_days
FROM facts
WINDOW sequence AS (PARTITION BY customer_id ORDER BY ordered_at NULLS FIRST, order_id NULLS FIRST, arm)
