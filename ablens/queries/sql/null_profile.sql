WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)), count(*) AS total_rows
    FROM (SELECT food_orders.*, arm AS is_target FROM food_orders JOIN members USING (customer_id))
)
SELECT column_name, null_count,
       round((100 * null_count / nullif(total_rows, 0))::DECIMAL(28, 9), 2)::DOUBLE AS null_pct, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_count)
ORDER BY null_count DESC, column_name
