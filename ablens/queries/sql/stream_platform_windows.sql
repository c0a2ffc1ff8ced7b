SELECT time_bucket(INTERVAL 3 HOUR, ordered_at) AS period_start, platform, arm,
       count(DISTINCT customer_id) AS users, count(order_id) AS orders, sum(money)::DOUBLE AS revenue
FROM facts
WHERE ordered_at IS NOT NULL
GROUP BY 1, 2, 3
