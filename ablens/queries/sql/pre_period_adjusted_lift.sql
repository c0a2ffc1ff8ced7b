WITH estimators AS (
    SELECT 'raw' AS estimator, 0::DOUBLE AS theta
    UNION ALL
    SELECT 'change', 1
    UNION ALL
    SELECT 'adjusted', coalesce(covar_samp(prior_spend, spend) / nullif(var_samp(prior_spend), 0), 0)
    FROM history
)
SELECT estimator, theta,
       avg(value) FILTER (arm = 'target') - avg(value) FILTER (arm = 'control') AS diff,
       sqrt(
           var_samp(value) FILTER (arm = 'target') / count(*) FILTER (arm = 'target')
           + var_samp(value) FILTER (arm = 'control') / count(*) FILTER (arm = 'control')
       ) AS std_error
FROM (SELECT *, spend - theta * prior_spend AS value FROM estimators LEFT JOIN history ON true)
GROUP BY estimator, theta
