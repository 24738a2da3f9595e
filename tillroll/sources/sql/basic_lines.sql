basic_lines AS (
    SELECT *, quantity * unit_price::DECIMAL(38, 4) AS amount
    FROM order_lines
    WHERE quantity > 0 AND customer_id IS NOT NULL
)
