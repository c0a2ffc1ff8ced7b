SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(arm, '') AS arm,
       nullif(order_created_at, '') AS order_created_at, amount AS order_total_amount,
       nullif(platform, '') AS origin_platform, nullif(district, '') AS delivery_address_district
FROM facts
