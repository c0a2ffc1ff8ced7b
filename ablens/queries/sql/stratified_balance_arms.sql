WITH placed AS (
    SELECT customer_id, arm, home_city,
           row_number() OVER (PARTITION BY home_city, arm ORDER BY md5('25:' || customer_id)) AS place
    FROM members LEFT JOIN profiles USING (customer_id)
)
SELECT customer_id, arm, home_city
FROM placed
QUALIFY count(*) OVER (PARTITION BY home_city, place) = (SELECT count(DISTINCT arm) FROM members)
