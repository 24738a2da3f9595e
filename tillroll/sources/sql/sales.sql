sales AS (
    SELECT *, quantity * unit_price::DECIMAL(38, 4) AS amount
    FROM order_lines
    WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL
)
