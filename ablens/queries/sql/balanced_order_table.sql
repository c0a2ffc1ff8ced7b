SELECT order_id, customer_id, arm, merchant_id, ordered_at, amount, platform, district FROM balanced_facts
