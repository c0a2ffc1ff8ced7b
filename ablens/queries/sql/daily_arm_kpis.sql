SELECT order_date, arm, sum(money)::DOUBLE AS revenue, count(order_id) AS orders,
       revenue / nullif(orders, 0) AS revenue_per_order
FROM facts
GROUP BY order_date, arm
ORDER BY order_date NULLS FIRST, arm
