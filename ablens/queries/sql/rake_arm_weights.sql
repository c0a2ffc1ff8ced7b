WITH RECURSIVE shares AS (
    SELECT customer_id, arm, home_city, signup_year,
           count(*) OVER (PARTITION BY arm) / count(*) OVER () AS arm_share,
           count(*) OVER (PARTITION BY home_city) AS in_city,
           count(*) OVER (PARTITION BY signup_year) AS in_year
    FROM members LEFT JOIN profiles USING (customer_id)
),
steps AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight FROM shares
    UNION ALL
    SELECT * EXCLUDE (step, weight), step + 1,
           weight * arm_share * CASE step % 2
               WHEN 0 THEN in_city / sum(weight) OVER (PARTITION BY arm, home_city)
               ELSE in_year / sum(weight) OVER (PARTITION BY arm, signup_year)
           END
    FROM steps
    WHERE step < 40
)
SELECT customer_id, arm, home_city, signup_year, weight FROM steps WHERE step = 40
