SELECT arm, users, min(users) FILTER (arm IS NOT NULL AND users > 0) OVER () AS smallest_arm_users
FROM (SELECT is_target AS arm, count(DISTINCT customer_id) AS users FROM ab_assignments GROUP BY is_target)
