WITH percentile AS (
    SELECT list(spend ORDER BY spend)[(99 * count(*) + 99) // 100] FROM history
),
outcomes AS (
    SELECT arm, 'capped_spend' AS metric, least(spend, (FROM percentile)) AS value FROM history
    UNION ALL
    SELECT arm, 'spend', spend FROM history
    UNION ALL
    SELECT arm, 'conversion', (row_count > 0)::INTEGER FROM history
    UNION ALL
    SELECT NULL, unnest(['capped_spend', 'spend', 'conversion']), NULL
)
-- 0.8416212335729143 is the normal quantile for a power of 80%.
SELECT metric, CASE metric WHEN 'capped_spend' THEN (FROM percentile)::DOUBLE END AS cap,
       avg(value) FILTER (arm = 'control') AS baseline,
       (1.96 + 0.8416212335729143) * sqrt(
           var_samp(value) FILTER (arm = 'target') / count(*) FILTER (arm = 'target')
           + var_samp(value) FILTER (arm = 'control') / count(*) FILTER (arm = 'control')
       ) AS detectable_diff,
       detectable_diff / nullif(baseline, 0) AS detectable_lift,
       ceil(
           2 * var_samp(value) FILTER (arm = 'control')
           * ((1.96 + 0.8416212335729143) / nullif(0.05 * baseline, 0)) ^ 2
       )::BIGINT AS members_per_arm
FROM outcomes
GROUP BY metric
