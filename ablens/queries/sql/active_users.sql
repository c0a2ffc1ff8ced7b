SELECT arm, count(*) AS assigned, count(orders) AS users,
       round((100 * users / assigned)::DECIMAL(28, 9), 2)::DOUBLE AS users_pct
FROM members LEFT JOIN buyers USING (customer_id, arm)
GROUP BY arm
