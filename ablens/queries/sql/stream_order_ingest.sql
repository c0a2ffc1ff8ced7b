SELECT line_id, CASE WHEN doc IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       order_id, customer_id, ordered_at, amount
FROM order_json_lines LEFT JOIN delivered USING (line_id)
WHERE regexp_matches(line_text, '[^\s\pZ]')
