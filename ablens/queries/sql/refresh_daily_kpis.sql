SELECT order_date, arm, count(*) AS orders, sum(money)::DOUBLE AS revenue
FROM current_records JOIN members USING (customer_id)
GROUP BY order_date, arm
