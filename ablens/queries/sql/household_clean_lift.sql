WITH placed AS (
    SELECT arm, spend, (row_count > 0)::INTEGER AS conversion,
           count(DISTINCT arm) OVER (PARTITION BY coalesce(group_id, customer_id)) > 1 AS is_mixed
    FROM history LEFT JOIN account_groups USING (customer_id)
),
outcomes AS (
    SELECT population, metric, arm, CASE metric WHEN 'spend' THEN spend ELSE conversion END AS value
    FROM (SELECT * FROM unnest(['all', 'clean', 'mixed']) p (population), unnest(['spend', 'conversion']) m (metric))
        LEFT JOIN placed ON population IN ('all', CASE WHEN is_mixed THEN 'mixed' ELSE 'clean' END)
),
compared AS (
    SELECT population, metric,
           count(*) FILTER (arm = 'target') AS n_target, count(*) FILTER (arm = 'control') AS n_control,
           avg(value) FILTER (arm = 'target') - avg(value) FILTER (arm = 'control') AS diff,
           sqrt(var_samp(value) FILTER (arm = 'target') / n_target
                + var_samp(value) FILTER (arm = 'control') / n_control) AS std_error
    FROM outcomes
    GROUP BY population, metric
)
SELECT *, diff - max(diff) FILTER (population = 'all') OVER (PARTITION BY metric) AS diff_vs_all FROM compared
