SELECT district, arm,
       (row_number() OVER (PARTITION BY district, arm ORDER BY orders DESC, merchant_id))::INTEGER AS rank_no,
       merchant_id,
       (SELECT min(restaurant_name) FROM restaurants WHERE id = merchant_id) AS restaurant_name,
       orders, revenue
FROM (
    SELECT district, arm, merchant_id, count(order_id) AS orders, sum(money)::DOUBLE AS revenue
    FROM facts
    WHERE merchant_id IS NOT NULL
    GROUP BY district, arm, merchant_id
)
QUALIFY rank_no <= 3
