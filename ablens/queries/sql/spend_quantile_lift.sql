WITH sorted AS (
    SELECT list(spend ORDER BY spend) FILTER (arm = 'target') AS target,
           list(spend ORDER BY spend) FILTER (arm = 'control') AS control
    FROM history
),
picked AS (
    SELECT percentile, target[(percentile * len(target) + 99) // 100] AS at_target,
           control[(percentile * len(control) + 99) // 100] AS at_control
    FROM generate_series(1, 99) AS percentiles (percentile), sorted
)
SELECT percentile::INTEGER AS percentile, at_target::DOUBLE AS spend_target, at_control::DOUBLE AS spend_control,
       (at_target - at_control)::DOUBLE AS diff
FROM picked
