WITH @sales
SELECT customer_id, stock_code, s.quantity, amount::DOUBLE AS amount, s.invoice_no AS sale_invoice,
       s.invoice_date AS sold_at, r.invoice_no AS return_invoice, r.invoice_date AS returned_at
FROM sales s
JOIN order_lines r USING (customer_id, stock_code, unit_price)
WHERE r.quantity = -s.quantity AND r.invoice_date BETWEEN s.invoice_date AND s.invoice_date + INTERVAL 24 HOUR
