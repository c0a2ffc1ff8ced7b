WITH halves AS (
    SELECT split_no::INTEGER AS split_no, md5(split_no || ':' || customer_id)[1] <= '7' AS in_a,
           orders > 1 AS repeats
    FROM generate_series(1, 200) AS splits (split_no) LEFT JOIN buyers ON arm = 'control'
),
counts AS (
    SELECT split_no, count(*) FILTER (in_a) AS n_a, count(*) FILTER (NOT in_a) AS n_b,
           count(*) FILTER (in_a AND repeats) AS repeat_a, count(*) FILTER (NOT in_a AND repeats) AS repeat_b,
           avg(repeats::INTEGER) AS p
    FROM halves
    GROUP BY split_no
)
SELECT * EXCLUDE (p),
       CASE WHEN n_a > 0 AND n_b > 0 AND p > 0 AND p < 1
           THEN (repeat_a / n_a - repeat_b / n_b) / sqrt(p * (1 - p) * (1 / n_a + 1 / n_b))
       END AS z_stat,
       coalesce(abs(z_stat) > 1.96, false) AS false_alarm
FROM counts
