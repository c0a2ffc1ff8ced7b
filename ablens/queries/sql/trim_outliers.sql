SELECT order_id, customer_id, arm, amount
FROM facts
WHERE amount IS NULL OR amount <= (
    SELECT list(amount ORDER BY amount)[(95 * count(*) + 99) // 100] FROM facts WHERE amount IS NOT NULL
)
