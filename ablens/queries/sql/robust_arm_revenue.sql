WITH RECURSIVE spends AS (
    SELECT arm, revenue AS spend FROM buyers WHERE revenue IS NOT NULL
),
medians AS (
    SELECT arm, count(*) AS users, list(spend ORDER BY spend)[(count(*) + 1) // 2] AS median_spend,
           min(spend) AS lowest, max(spend) AS highest
    FROM spends
    GROUP BY arm
),
spreads AS (
    SELECT arm, list_sort(list(abs(spend - median_spend)))[(count(*) + 1) // 2]::DOUBLE AS mad
    FROM spends JOIN medians USING (arm)
    GROUP BY arm
),
bisection AS (
    SELECT arm, 0 AS step, lowest::DOUBLE AS low, (highest - lowest)::DOUBLE / 2 AS half FROM medians
    UNION ALL
    SELECT arm, step + 1,
           low + half * (
               sum(least(greatest(spend - low - half, -1.345 * 1.4826 * mad), 1.345 * 1.4826 * mad)) > 1e-9
           )::INTEGER,
           half / 2
    FROM bisection JOIN spreads USING (arm) JOIN spends USING (arm)
    WHERE step < 70
    GROUP BY arm, step, low, half
)
SELECT arm, users, median_spend::DOUBLE AS median_spend, mad,
       CASE WHEN mad = 0 THEN median_spend::DOUBLE ELSE low END AS robust_mean
FROM medians JOIN spreads USING (arm) JOIN bisection USING (arm)
WHERE step = 70
