SELECT platform, arm, count(DISTINCT customer_id) AS users, count(order_id) AS orders,
       round((orders / users)::DECIMAL(28, 9), 2)::DOUBLE AS orders_per_user, avg(money) AS avg_amount
FROM facts
GROUP BY platform, arm
ORDER BY platform NULLS FIRST, arm
