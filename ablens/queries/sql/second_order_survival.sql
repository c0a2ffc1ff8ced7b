WITH dated AS (
    SELECT * FROM records WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
),
waits AS (
    SELECT arm, len(dates) > 1 AS came_back,
           (coalesce(dates[2], (SELECT max(order_date) FROM dated)) - dates[1])::INTEGER AS wait_days
    FROM (
        SELECT customer_id, list(day ORDER BY day) AS dates
        FROM (SELECT customer_id, min(order_date) AS day FROM dated GROUP BY customer_id, order_id)
        GROUP BY customer_id
    ) JOIN members USING (customer_id)
),
steps AS (
    SELECT arm, wait_days, (sum(count(*)) OVER (PARTITION BY arm ORDER BY wait_days DESC))::BIGINT AS at_risk,
           count(*) FILTER (came_back) AS reordered, count(*) FILTER (NOT came_back) AS censored
    FROM waits
    GROUP BY arm, wait_days
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY arm ORDER BY wait_days) AS survival FROM steps
