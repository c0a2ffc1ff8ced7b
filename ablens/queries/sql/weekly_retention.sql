WITH weeks AS (
    SELECT arm, customer_id, date_trunc('week', ordered_at)::DATE AS week,
           date_trunc('week', min(ordered_at) OVER (PARTITION BY customer_id))::DATE AS cohort_week
    FROM facts
    WHERE ordered_at IS NOT NULL
),
cohorts AS (
    SELECT arm, cohort_week, count(DISTINCT customer_id) AS cohort_users FROM weeks GROUP BY arm, cohort_week
)
SELECT arm, cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
       count(DISTINCT customer_id) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (arm, cohort_week)
GROUP BY 1, 2, 3, 4
