SELECT customer_id, arm, orders, revenue::DOUBLE AS revenue, (orders > 1)::INTEGER AS is_repeat FROM buyers
