SELECT order_id, customer_id, merchant_id, is_target AS arm, order_total_amount AS amount,
       customer_name AS consumer_name, created_at AS consumer_created_at, active AS consumer_active,
       home_city AS consumer_city, restaurant_name AS merchant_name, cuisine AS merchant_cuisine,
       price_range AS merchant_price_range
FROM food_orders
JOIN ab_assignments USING (customer_id)
LEFT JOIN consumers USING (customer_id)
LEFT JOIN restaurants ON id = merchant_id
