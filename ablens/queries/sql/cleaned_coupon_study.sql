WITH valid_records AS (
    SELECT * FROM current_records WHERE ordered_at IS NOT NULL AND amount >= 0
),
eligible_customers AS (
    SELECT customer_id FROM members GROUP BY customer_id HAVING count(*) = 1
    EXCEPT
    SELECT customer_id FROM valid_records
    GROUP BY customer_id HAVING 100 * count(*) > 5 * (SELECT count(*) FROM valid_records)
),
eligible_records AS (
    SELECT * FROM valid_records SEMI JOIN eligible_customers USING (customer_id)
),
staged AS (
    SELECT 'raw' AS stage, customer_id, order_id, money FROM records
    UNION ALL SELECT 'current', customer_id, order_id, money FROM current_records
    UNION ALL SELECT 'valid', customer_id, order_id, money FROM valid_records
    UNION ALL SELECT 'eligible', customer_id, order_id, money FROM eligible_records
    UNION ALL SELECT 'trimmed', customer_id, order_id, money FROM eligible_records
    WHERE amount <= (SELECT list(amount ORDER BY amount)[(95 * count(*) + 99) // 100] FROM eligible_records)
),
per_member AS (
    SELECT stage, arm, customer_id,
           stage IN ('raw', 'current', 'valid') OR customer_id IN (FROM eligible_customers) AS remains,
           count(staged.customer_id) AS row_count, count(order_id) AS orders, sum(money) AS money
    FROM (SELECT * FROM members, unnest(['raw', 'current', 'valid', 'eligible', 'trimmed']) s (stage))
        LEFT JOIN staged USING (stage, customer_id)
    GROUP BY stage, arm, customer_id
)
SELECT stage, arm, count(*) FILTER (remains) AS members, count(*) FILTER (row_count > 0) AS users,
       count(*) FILTER (orders > 1) AS repeat_users, sum(orders)::BIGINT AS orders,
       coalesce(sum(money), 0)::DOUBLE AS revenue, revenue / nullif(count(*) FILTER (remains), 0) AS revenue_per_member
FROM per_member
GROUP BY stage, arm
