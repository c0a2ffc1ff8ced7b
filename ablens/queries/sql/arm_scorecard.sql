WITH by_row AS (
    SELECT arm, count(DISTINCT customer_id) AS users, count(order_id) AS orders, sum(money) AS revenue,
           avg(gap_days) AS gap_days, count(*) FILTER (isodow(ordered_at) >= 5) AS weekend_orders
    FROM (
        SELECT *, order_date - lag(order_date) OVER (
            PARTITION BY customer_id ORDER BY ordered_at NULLS FIRST, order_id NULLS FIRST, arm
        ) AS gap_days
        FROM facts
    )
    GROUP BY arm
),
by_buyer AS (
    SELECT arm, avg((orders > 1)::INTEGER) AS repeat_share, avg(revenue) AS mean_spend
    FROM buyers
    GROUP BY arm
)
SELECT arm, users, orders, revenue::DOUBLE AS revenue,
       round((revenue / nullif(orders, 0))::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_order,
       round((100 * repeat_share)::DECIMAL(28, 9), 2)::DOUBLE AS repeat_pct,
       round((orders / users)::DECIMAL(28, 9), 2)::DOUBLE AS orders_per_user,
       round(mean_spend::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_user,
       round(gap_days::DECIMAL(28, 9), 2)::DOUBLE AS avg_gap_days,
       weekend_orders,
       round((100 * weekend_orders / nullif(orders, 0))::DECIMAL(28, 9), 2)::DOUBLE AS weekend_pct
FROM by_row JOIN by_buyer USING (arm)
