SELECT arm, count(gap_days) AS gaps, round(avg(gap_days)::DECIMAL(28, 9), 2)::DOUBLE AS avg_gap_days
FROM (
    SELECT arm, order_date - lag(order_date) OVER (
        PARTITION BY customer_id ORDER BY ordered_at NULLS FIRST, order_id NULLS FIRST, arm
    ) AS gap_days
    FROM facts
)
GROUP BY arm
