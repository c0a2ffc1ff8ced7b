WITH ranked AS (
    SELECT arm, count(*) OVER (PARTITION BY spend) AS tied,
           rank() OVER (ORDER BY spend) + (tied - 1) / 2 AS mid_rank
    FROM history
),
totals AS (
    SELECT count(*) FILTER (arm = 'target') AS n_target, count(*) FILTER (arm = 'control') AS n_control,
           coalesce(sum(mid_rank) FILTER (arm = 'target'), 0) - n_target * (n_target + 1) / 2 AS u_stat,
           nullif(n_target * n_control, 0) AS pairs,
           pairs * var_samp(mid_rank) / count(*) AS variance
    FROM ranked
)
SELECT n_target, n_control, u_stat, u_stat / pairs AS win_share,
       (u_stat - pairs / 2) / nullif(sqrt(variance), 0) AS z_stat
FROM totals
