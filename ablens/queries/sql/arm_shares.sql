SELECT arm, users,
       round((100 * users / sum(users) OVER ())::DECIMAL(28, 9), 2)::DOUBLE AS users_pct,
       orders,
       round((100 * orders / nullif(sum(orders) OVER (), 0))::DECIMAL(28, 9), 2)::DOUBLE AS orders_pct,
       avg_amount, revenue,
       (sum(users) OVER ())::BIGINT AS total_users,
       (sum(orders) OVER ())::BIGINT AS total_orders
FROM (
    SELECT arm, count(DISTINCT customer_id) AS users, count(order_id) AS orders, avg(money) AS avg_amount,
           sum(money)::DOUBLE AS revenue
    FROM facts
    GROUP BY arm
)
