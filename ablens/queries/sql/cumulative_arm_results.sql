WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM facts
),
arms AS (
    SELECT arm, count(*) AS size FROM members GROUP BY arm
),
so_far AS (
    SELECT day, arms.arm, size, count(DISTINCT customer_id) AS cum_users, count(order_id) AS cum_orders,
           coalesce(sum(money), 0)::DOUBLE AS cum_revenue
    FROM calendar CROSS JOIN arms LEFT JOIN facts ON facts.arm = arms.arm AND order_date <= day
    GROUP BY day, arms.arm, size
)
SELECT day AS order_date, arm,
       cum_users - lag(cum_users, 1, 0) OVER (PARTITION BY arm ORDER BY day) AS new_users,
       cum_users, cum_orders, cum_revenue, cum_revenue / size AS revenue_per_member
FROM so_far
