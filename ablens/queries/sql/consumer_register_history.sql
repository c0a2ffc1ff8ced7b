WITH split_lines AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM consumer_csv_lines
),
headers AS (
    SELECT file_name, arg_min(fields, line_id) AS names FROM split_lines WHERE line_no = 1 GROUP BY file_name
),
states AS (
    SELECT customer_id, NULL::BIGINT AS line_id, min(active) AS active, min(home_city) AS home_city,
           min(phone_key) AS phone_key, min(device_key) AS device_key
    FROM consumers
    GROUP BY customer_id
    UNION ALL
    SELECT fields[list_position(names, 'customer_id')], line_id,
           CASE lower(fields[list_position(names, 'active')]) WHEN 'true' THEN true WHEN 'false' THEN false END,
           fields[list_position(names, 'home_city')], fields[list_position(names, 'phone_key')],
           fields[list_position(names, 'device_key')]
    FROM split_lines JOIN headers USING (file_name)
    WHERE line_no != 1
),
versions AS (
    SELECT * FROM states
    WHERE customer_id IS NOT NULL
    QUALIFY [active::VARCHAR, home_city, phone_key, device_key] IS DISTINCT FROM
        lag([active::VARCHAR, home_city, phone_key, device_key])
            OVER (PARTITION BY customer_id ORDER BY line_id NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, active, home_city, phone_key, device_key,
       line_id AS from_line, lead(line_id) OVER in_order AS to_line
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY line_id NULLS FIRST)
