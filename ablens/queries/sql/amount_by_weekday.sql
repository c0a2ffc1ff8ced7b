SELECT (isodow(ordered_at) - 1)::INTEGER AS weekday_no, strftime(ordered_at, '%a') AS weekday_name,
       avg(money) AS avg_amount
FROM facts
GROUP BY 1, 2
ORDER BY weekday_no NULLS LAST
