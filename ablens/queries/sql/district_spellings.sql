SELECT nullif(trim(regexp_replace(upper(strip_accents(spelling)), '[\s\pZ]+', ' ', 'g')), '') AS district,
       count(DISTINCT spelling) AS spellings, count(order_id) AS orders, sum(money)::DOUBLE AS revenue
FROM (SELECT district AS spelling, order_id, money FROM facts)
GROUP BY 1
