SELECT order_id, customer_id, ordered_at, amount, received_at, versions FROM current_records
