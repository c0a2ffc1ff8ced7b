WITH visits AS (
    SELECT customer_id, arm, (order_date - DATE '2024-01-01')::INTEGER AS visit_day
    FROM facts
    WHERE arm IN ('target', 'control') AND order_date >= DATE '2024-01-01'
),
sizes AS (
    SELECT nullif(count(*) FILTER (arm = 'target'), 0) AS n_target,
           nullif(count(*) FILTER (arm = 'control'), 0) AS n_control
    FROM members
),
looks AS (
    SELECT day_no,
           count(DISTINCT customer_id) FILTER (arm = 'target') / n_target AS rate_target,
           count(DISTINCT customer_id) FILTER (arm = 'control') / n_control AS rate_control,
           rate_target - rate_control AS diff,
           rate_target * (1 - rate_target) / n_target + rate_control * (1 - rate_control) / n_control AS v
    FROM (SELECT DISTINCT min(visit_day) AS day_no FROM visits GROUP BY customer_id)
    JOIN visits ON visit_day <= day_no, sizes
    GROUP BY day_no, n_target, n_control
)
-- The normal density of diff without an effect, over its density if effects have a deviation of 0.02.
SELECT * EXCLUDE (v), sqrt(v) AS std_error,
       least(1, min(
           CASE WHEN v > 0 THEN sqrt((v + 0.0004) / v) * exp(diff ^ 2 / (2 * (v + 0.0004)) - diff ^ 2 / (2 * v)) END
       ) OVER (ORDER BY day_no)) AS p_value
FROM looks
