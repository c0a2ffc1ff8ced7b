WITH numbered AS (
    SELECT row_number() OVER () AS row_no, ordered_at >= DATE '2024-01-01' AS in_campaign, arm, basket
    FROM food_orders JOIN members USING (customer_id) LEFT JOIN utc_times ON written = order_created_at
),
filled AS (
    SELECT in_campaign, arm, sum(entry.quantity) AS items,
           sum(entry.quantity * entry.unit_price::DECIMAL(18, 2)) AS price
    FROM (SELECT row_no, in_campaign, arm, unnest(basket) AS entry FROM numbered)
    WHERE entry.quantity > 0 AND entry.unit_price IS NOT NULL
    GROUP BY row_no, in_campaign, arm
)
SELECT in_campaign, arm, count(*) AS baskets,
       round(avg(items)::DECIMAL(28, 9), 2)::DOUBLE AS items_per_basket,
       round((sum(price) / sum(items))::DECIMAL(28, 9), 2)::DOUBLE AS price_per_item,
       round((100 * avg((items = 1)::INTEGER))::DECIMAL(28, 9), 2)::DOUBLE AS single_item_pct
FROM filled
GROUP BY in_campaign, arm
