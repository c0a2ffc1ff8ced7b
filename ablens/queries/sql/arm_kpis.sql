SELECT arm, count(DISTINCT customer_id) AS users, count(order_id) AS orders, sum(money)::DOUBLE AS revenue,
       round((sum(money) / nullif(count(order_id), 0))::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_order
FROM facts
GROUP BY arm
