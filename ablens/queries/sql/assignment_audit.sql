WITH listed AS (
    SELECT customer_id, count(*) AS assignment_rows FROM ab_assignments GROUP BY customer_id
),
issues AS (
    SELECT customer_id, 'several_arms' AS issue FROM members GROUP BY customer_id HAVING count(*) > 1
    UNION
    SELECT customer_id, 'repeated' FROM ab_assignments
    GROUP BY customer_id, is_target HAVING count(is_target) > 1
    UNION
    SELECT customer_id, 'no_arm' FROM ab_assignments WHERE is_target IS NULL
    UNION
    SELECT customer_id, 'not_registered' FROM ab_assignments ANTI JOIN consumers USING (customer_id)
)
SELECT customer_id, issue, assignment_rows FROM issues JOIN listed USING (customer_id)
UNION ALL
SELECT NULL, 'no_customer', assignment_rows FROM listed WHERE customer_id IS NULL
