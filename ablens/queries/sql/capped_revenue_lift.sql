WITH capped AS (
    SELECT arm,
           least(spend, (SELECT list(spend ORDER BY spend)[(99 * count(*) + 99) // 100] FROM history)) AS spend
    FROM history
)
SELECT max(spend)::DOUBLE AS cap,
       count(*) FILTER (arm = 'target') AS n_target, count(*) FILTER (arm = 'control') AS n_control,
       avg(spend) FILTER (arm = 'target') AS mean_target, avg(spend) FILTER (arm = 'control') AS mean_control,
       mean_target - mean_control AS diff,
       sqrt(
           var_samp(spend) FILTER (arm = 'target') / n_target
           + var_samp(spend) FILTER (arm = 'control') / n_control
       ) AS std_error,
       diff - 1.96 * std_error AS ci_low, diff + 1.96 * std_error AS ci_high, diff * n_target AS extra_revenue
FROM capped
