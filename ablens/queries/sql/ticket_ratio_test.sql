WITH ratios AS (
    SELECT arm, coalesce(sum(revenue), 0) / nullif(sum(orders), 0) AS ratio FROM buyers GROUP BY arm
),
arms AS (
    SELECT arm, ratio,
           var_samp(coalesce(revenue, 0) - ratio * orders) / nullif(count(*) * avg(orders) ^ 2, 0) AS variance
    FROM buyers JOIN ratios USING (arm)
    GROUP BY arm, ratio
)
SELECT max(ratio) FILTER (arm = 'target') AS ratio_target,
       max(ratio) FILTER (arm = 'control') AS ratio_control,
       ratio_target - ratio_control AS diff,
       sqrt(max(variance) FILTER (arm = 'target') + max(variance) FILTER (arm = 'control')) AS std_error,
       diff / nullif(std_error, 0) AS z_stat
FROM arms
