WITH @csv_lines
SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM csv_lines
WHERE customer_id IS NOT NULL AND quantity > 0
