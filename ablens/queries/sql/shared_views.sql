-- Views that every definition in this folder may use.
WITH RECURSIVE members AS (
    SELECT DISTINCT customer_id, is_target AS arm
    FROM ab_assignments
    WHERE customer_id IS NOT NULL AND is_target IS NOT NULL
),
balanced_members AS (
    SELECT customer_id, arm
    FROM members
    QUALIFY row_number() OVER (PARTITION BY arm ORDER BY md5('25:' || customer_id), customer_id)
        <= (SELECT min(n) FROM (SELECT count(*) AS n FROM members GROUP BY arm))
),
json_objects AS (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc
    FROM order_json_lines
    WHERE json_type(doc) = 'OBJECT'
),
utc_times AS (
    SELECT written,
           try_cast(part.clock AS TIMESTAMP) - to_minutes(
               coalesce(try_cast(part.sign || part.hours AS INTEGER), 0) * 60
               + coalesce(try_cast(part.sign || part.minutes AS INTEGER), 0)
           ) AS ordered_at
    FROM (
        SELECT written,
               regexp_extract(
                   written,
                   '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d)(?::?(\d\d))?)?$',
                   ['clock', 'sign', 'hours', 'minutes']
               ) AS part
        FROM (
            SELECT order_created_at AS written FROM food_orders
            UNION
            SELECT doc ->> 'order_created_at' FROM json_objects
        )
    )
),
records AS (
    SELECT order_id, customer_id, merchant_id, order_created_at, received_at, ordered_at,
           ordered_at::DATE AS order_date,
           order_total_amount AS amount,
           order_total_amount::DECIMAL(18, 2) AS money,
           origin_platform AS platform,
           delivery_address_district AS district,
           delivery_address_city AS city
    FROM food_orders LEFT JOIN utc_times ON written = order_created_at
),
current_records AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
    FROM records
    WHERE order_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY received_at DESC, amount DESC NULLS LAST, order_created_at DESC NULLS LAST,
                 customer_id DESC NULLS LAST
    )
),
delivered AS (
    SELECT line_id, doc, ordered_at,
           doc ->> 'order_id' AS order_id,
           doc ->> 'customer_id' AS customer_id,
           try_cast(doc ->> 'order_total_amount' AS DOUBLE) AS amount
    FROM json_objects LEFT JOIN utc_times ON written = (doc ->> 'order_created_at')
    WHERE coalesce(json_type(doc, '$.order_total_amount'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
),
facts AS (
    SELECT * FROM records JOIN members USING (customer_id)
),
balanced_facts AS (
    SELECT * FROM records JOIN balanced_members USING (customer_id)
),
buyers AS (
    SELECT customer_id, arm, count(order_id) AS orders, sum(money) AS revenue
    FROM facts
    GROUP BY customer_id, arm
),
history AS (
    SELECT customer_id, arm,
           count(order_id) FILTER (order_date < DATE '2024-01-01') AS prior_orders,
           count(*) FILTER (order_date >= DATE '2024-01-01') AS row_count,
           count(order_id) FILTER (order_date >= DATE '2024-01-01') AS orders,
           coalesce(sum(money) FILTER (order_date < DATE '2024-01-01'), 0) AS prior_spend,
           coalesce(sum(money) FILTER (order_date >= DATE '2024-01-01'), 0) AS spend
    FROM members LEFT JOIN records USING (customer_id)
    WHERE arm IN ('target', 'control')
    GROUP BY customer_id, arm
),
profiles AS (
    SELECT customer_id, min(home_city) AS home_city, min(created_at) AS signed_up_at,
           year(min(created_at))::INTEGER AS signup_year
    FROM consumers
    GROUP BY customer_id
),
tokens AS (
    SELECT customer_id, 'phone:' || phone_key AS token FROM consumers WHERE phone_key <> ''
    UNION
    SELECT customer_id, 'device:' || device_key FROM consumers WHERE device_key <> ''
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY token) AS b FROM tokens
),
links AS (
    SELECT a, b FROM spokes WHERE a <> b UNION SELECT b, a FROM spokes WHERE a <> b
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM consumers WHERE customer_id IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
),
account_groups AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
),
districts AS (
    SELECT district, count(order_id) AS orders, sum(money)::DOUBLE AS revenue,
           round((sum(money) / nullif(count(order_id), 0))::DECIMAL(28, 9), 2)::DOUBLE AS revenue_per_order
    FROM facts
    GROUP BY district
)
