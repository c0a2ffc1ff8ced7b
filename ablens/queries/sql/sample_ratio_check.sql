WITH placed AS (
    SELECT * FROM members LEFT JOIN profiles USING (customer_id) WHERE arm IN ('target', 'control')
),
counts AS (
    SELECT dimension, segment, count(*) FILTER (arm = 'target') AS n_target, count(*) AS n
    FROM (
        SELECT arm, 'home_city' AS dimension, home_city AS segment FROM placed
        UNION ALL
        SELECT arm, 'signup_year', signup_year::VARCHAR FROM placed
    )
    GROUP BY dimension, segment
),
overall AS (
    SELECT count(*) AS total, count(*) FILTER (arm = 'target') AS treated, treated / total AS p FROM placed
)
SELECT dimension, segment, n_target, n - n_target AS n_control, n_target / n AS target_share,
       CASE WHEN n < total AND p > 0 AND p < 1
           THEN (target_share - (treated - n_target) / (total - n)) / sqrt(p * (1 - p) * (1 / n + 1 / (total - n)))
       END AS z_stat,
       coalesce(abs(z_stat) > 3.29, false) AS mismatch
FROM counts, overall
