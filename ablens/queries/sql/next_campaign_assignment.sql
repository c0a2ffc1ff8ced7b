WITH customers AS (
    SELECT customer_id, group_id, count(DISTINCT order_id) AS past_orders
    FROM account_groups LEFT JOIN food_orders USING (customer_id)
    GROUP BY customer_id, group_id
),
paired AS (
    SELECT group_id, (row_number() OVER (ORDER BY count(*) DESC, sum(past_orders) DESC, group_id) + 1) // 2 AS pair_no
    FROM customers
    GROUP BY group_id
),
winners AS (
    SELECT arg_min(group_id, md5('arm:25:' || group_id)) AS group_id, 'target' AS arm
    FROM paired
    GROUP BY pair_no
    HAVING count(*) = 2
)
SELECT customer_id, group_id, past_orders, pair_no, coalesce(arm, 'control') AS arm
FROM customers JOIN paired USING (group_id) LEFT JOIN winners USING (group_id)
