WITH items AS (
    SELECT 'arm' AS report, NULL::VARCHAR AS item, arm, order_id, money FROM balanced_facts
    UNION ALL
    SELECT 'platform_arm', platform, arm, order_id, money FROM balanced_facts
    UNION ALL
    SELECT 'day_arm', order_date::VARCHAR, arm, order_id, money FROM balanced_facts
    UNION ALL
    SELECT 'day', order_date::VARCHAR, NULL, order_id, money FROM balanced_facts
    UNION ALL
    SELECT 'weekday', strftime(ordered_at, '%a'), NULL, order_id, money FROM balanced_facts
    UNION ALL
    SELECT 'hour_band', (hour(ordered_at) // 3 * 3) || '–' || (hour(ordered_at) // 3 * 3 + 3), NULL, order_id, money
    FROM balanced_facts
    UNION ALL
    SELECT 'district', district, NULL, order_id, money FROM balanced_facts
)
SELECT report, item, arm, count(order_id) AS orders, sum(money)::DOUBLE AS revenue, avg(money) AS avg_amount
FROM items
GROUP BY report, item, arm
