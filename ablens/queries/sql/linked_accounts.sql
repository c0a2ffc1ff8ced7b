SELECT customer_id, group_id, group_size, group_arms
FROM account_groups JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_size, count(DISTINCT arm) AS group_arms
    FROM account_groups LEFT JOIN members USING (customer_id)
    GROUP BY group_id
) USING (group_id)
