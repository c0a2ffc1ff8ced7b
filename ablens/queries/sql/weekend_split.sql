SELECT arm, orders, orders - weekend_orders AS weekday_orders, weekend_orders,
       round((100 * weekday_orders / nullif(orders, 0))::DECIMAL(28, 9), 1)::DOUBLE AS weekday_pct,
       round((100 * weekend_orders / nullif(orders, 0))::DECIMAL(28, 9), 1)::DOUBLE AS weekend_pct
FROM (
    SELECT arm, count(order_id) AS orders, count(*) FILTER (isodow(ordered_at) >= 5) AS weekend_orders
    FROM facts
    GROUP BY arm
)
