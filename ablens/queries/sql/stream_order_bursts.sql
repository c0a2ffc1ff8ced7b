WITH marked AS (
    SELECT customer_id, arm, order_id, ordered_at,
           ordered_at > lag(ordered_at) OVER (PARTITION BY customer_id, arm ORDER BY ordered_at)
               + INTERVAL 30 MINUTE AS after_pause
    FROM facts
    WHERE ordered_at IS NOT NULL AND order_id IS NOT NULL
)
SELECT customer_id, arm, min(ordered_at) AS started_at, max(ordered_at) AS ended_at,
       count(DISTINCT order_id) AS orders
FROM (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY customer_id, arm ORDER BY ordered_at) AS burst_no
    FROM marked
)
GROUP BY customer_id, arm, burst_no
HAVING count(DISTINCT order_id) > 1
