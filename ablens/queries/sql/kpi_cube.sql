SELECT concat_ws(
           ',',
           CASE WHEN grouping(arm) = 0 THEN 'arm' END,
           CASE WHEN grouping(platform) = 0 THEN 'platform' END,
           CASE WHEN grouping(district) = 0 THEN 'district' END
       ) AS grouped_by,
       arm, platform, district,
       count(DISTINCT customer_id) AS users, count(order_id) AS orders, sum(money)::DOUBLE AS revenue
FROM facts
GROUP BY CUBE (arm, platform, district)
HAVING count(*) > 0
