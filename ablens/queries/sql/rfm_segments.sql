WITH timed_buyers AS (
    SELECT customer_id, arm, max(order_date) AS last_date, count(order_id) AS orders,
           coalesce(sum(money), 0) AS spend
    FROM facts
    WHERE ordered_at IS NOT NULL
    GROUP BY customer_id, arm
)
-- The cut at place ceil(k * n / 5) lies below a value exactly if at least that many values do.
SELECT customer_id, arm, last_date, orders, spend::DOUBLE AS revenue,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM timed_buyers
