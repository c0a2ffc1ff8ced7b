SELECT DISTINCT order_id, customer_id, order_created_at, order_total_amount
FROM food_orders
WHERE order_id IS NOT NULL
