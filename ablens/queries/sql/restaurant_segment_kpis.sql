SELECT cuisine, price_range, arm, count(DISTINCT customer_id) AS users, count(order_id) AS orders,
       sum(money)::DOUBLE AS revenue, avg(money) AS avg_amount
FROM facts LEFT JOIN (
    SELECT id, min(cuisine) AS cuisine, min(price_range) AS price_range FROM restaurants GROUP BY id
) ON id = merchant_id
GROUP BY cuisine, price_range, arm
