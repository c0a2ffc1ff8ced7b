SELECT arm,
       round((100 * avg((orders > 1)::INTEGER))::DECIMAL(28, 9), 2)::DOUBLE AS repeat_pct,
       round(avg(orders)::DECIMAL(28, 9), 2)::DOUBLE AS orders_per_user,
       round(avg(revenue)::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_user
FROM buyers
GROUP BY arm
