WITH covariates AS (
    SELECT arm, 'prior_orders' AS covariate, prior_orders::DOUBLE AS value FROM history
    UNION ALL
    SELECT arm, 'prior_spend', prior_spend FROM history
    UNION ALL
    SELECT arm, 'account_days', DATE '2024-01-01' - signed_up_at::DATE
    FROM history JOIN profiles USING (customer_id)
    UNION ALL
    SELECT NULL, unnest(['prior_orders', 'prior_spend', 'account_days']), NULL
)
SELECT covariate,
       count(value) FILTER (arm = 'target') AS n_target, count(value) FILTER (arm = 'control') AS n_control,
       avg(value) FILTER (arm = 'target') AS mean_target, avg(value) FILTER (arm = 'control') AS mean_control,
       (mean_target - mean_control) / nullif(
           sqrt((var_samp(value) FILTER (arm = 'target') + var_samp(value) FILTER (arm = 'control')) / 2), 0
       ) AS std_diff
FROM covariates
GROUP BY covariate
