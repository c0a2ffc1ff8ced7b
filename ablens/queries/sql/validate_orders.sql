SELECT order_id, customer_id, merchant_id, order_created_at, amount AS order_total_amount,
       concat_ws(
           ',',
           CASE WHEN order_id IS NULL THEN 'no_order_id' END,
           CASE WHEN count(order_id) OVER (PARTITION BY order_id) > 1 THEN 'repeated_order_id' END,
           CASE WHEN customer_id IS NULL THEN 'no_customer'
                WHEN customer_id NOT IN (SELECT customer_id FROM members) THEN 'unassigned_customer' END,
           CASE WHEN (merchant_id IN (SELECT id FROM restaurants)) IS NOT TRUE THEN 'unknown_merchant' END,
           CASE WHEN ordered_at IS NULL THEN 'bad_time' END,
           CASE WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END
       ) AS reasons
FROM records
QUALIFY reasons <> ''
