SELECT signup_year, arm, count(*) AS assigned, count(orders) AS users,
       count(*) FILTER (orders > 1) AS repeat_users,
       coalesce(sum(orders), 0)::BIGINT AS orders,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       coalesce(sum(revenue), 0) / count(*) AS revenue_per_member
FROM members LEFT JOIN profiles USING (customer_id) LEFT JOIN buyers USING (customer_id, arm)
GROUP BY signup_year, arm
