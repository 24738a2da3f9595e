SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM order_lines
QUALIFY rank() OVER (PARTITION BY invoice_no ORDER BY landed_at, source_file) = 1 OR invoice_no IS NULL
