WITH last_lines AS (
    SELECT * FROM delivered
    WHERE order_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id)
)
SELECT order_id, customer_id, ordered_at, amount,
       CASE WHEN order_id IN (SELECT order_id FROM current_records) THEN 'updated' ELSE 'inserted' END AS outcome
FROM last_lines
UNION ALL
SELECT order_id, customer_id, ordered_at, amount, 'kept'
FROM current_records ANTI JOIN last_lines USING (order_id)
