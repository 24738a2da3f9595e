WITH movements AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line_id
    FROM order_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT r.customer_id, r.stock_code, r.invoice_no AS return_invoice, r.invoice_date AS returned_at,
       -r.quantity AS returned_units, p.invoice_no AS purchase_invoice, p.invoice_date AS purchased_at,
       p.quantity AS purchased_units
FROM movements r
LEFT JOIN movements p
    ON p.customer_id = r.customer_id AND p.stock_code = r.stock_code AND p.invoice_date <= r.invoice_date
       AND p.quantity > 0
WHERE r.quantity < 0
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY p.invoice_date DESC, p.invoice_no, p.quantity DESC) = 1
