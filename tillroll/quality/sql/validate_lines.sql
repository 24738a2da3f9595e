WITH @sales,
@basic_lines,
staged AS (
    SELECT 'raw' AS stage, * FROM order_lines
    UNION ALL SELECT 'basic', * EXCLUDE (amount) FROM basic_lines
    UNION ALL SELECT 'strict', * EXCLUDE (amount) FROM sales
)
SELECT stage, count(landed_at) AS row_count,
       row_count - count(customer_id) AS null_customer_id, row_count - count(invoice_date) AS null_invoice_date,
       row_count - count(quantity) AS null_quantity, row_count - count(unit_price) AS null_unit_price,
       row_count - count(quantity::DOUBLE * unit_price) AS null_total_price,
       count(*) FILTER (quantity <= 0) AS bad_quantity, count(*) FILTER (unit_price <= 0) AS bad_price,
       CASE WHEN row_count = 0 THEN 'empty' WHEN bad_quantity > 0 THEN 'bad_quantity'
            WHEN bad_price > 0 THEN 'bad_price'
            WHEN null_customer_id + null_invoice_date + null_total_price > 0 OR row_count < 100000 THEN 'warning'
            ELSE 'ok' END AS verdict
FROM (VALUES ('raw'), ('basic'), ('strict')) stages(stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
