SELECT food_orders.*, is_target AS arm FROM food_orders JOIN ab_assignments USING (customer_id)
