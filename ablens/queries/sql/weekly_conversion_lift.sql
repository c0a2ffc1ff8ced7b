WITH sizes AS (
    SELECT nullif(count(*) FILTER (arm = 'target'), 0) AS n_target,
           nullif(count(*) FILTER (arm = 'control'), 0) AS n_control
    FROM members
),
weeks AS (
    SELECT floor((order_date - DATE '2024-01-01') / 7)::INTEGER AS week_no,
           count(DISTINCT order_date)::INTEGER AS days_observed, days_observed = 7 AS is_complete,
           count(DISTINCT customer_id) FILTER (arm = 'target') / n_target AS rate_target,
           count(DISTINCT customer_id) FILTER (arm = 'control') / n_control AS rate_control,
           rate_target - rate_control AS diff,
           sqrt(rate_target * (1 - rate_target) / n_target + rate_control * (1 - rate_control) / n_control)
               AS std_error,
           diff - 1.96 * std_error AS ci_low, diff + 1.96 * std_error AS ci_high
    FROM facts, sizes
    WHERE arm IN ('target', 'control') AND ordered_at IS NOT NULL
    GROUP BY week_no, n_target, n_control
)
SELECT *, CASE
    WHEN is_complete AND week_no >= 0 THEN diff - (SELECT diff FROM weeks WHERE is_complete AND week_no = 0)
END AS change
FROM weeks
ORDER BY week_no
