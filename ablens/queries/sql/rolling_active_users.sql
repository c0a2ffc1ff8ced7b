SELECT day AS order_date, days.arm,
       count(DISTINCT customer_id) FILTER (day - order_date < 1) AS users_1d,
       count(DISTINCT customer_id) FILTER (day - order_date < 7) AS users_7d,
       count(DISTINCT customer_id) FILTER (day - order_date < 28) AS users_28d
FROM (SELECT DISTINCT arm, order_date AS day FROM facts) AS days
JOIN facts ON facts.arm = days.arm AND order_date <= day
GROUP BY day, days.arm
