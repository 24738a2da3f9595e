SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count,
       count(*) FILTER (quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL)
           AS kept_rows,
       count(*) - count(customer_id) AS null_customers, count(*) - count(invoice_date) AS null_dates,
       count(*) FILTER (quantity <= 0) AS bad_quantities, count(*) FILTER (unit_price <= 0) AS bad_prices,
       count(*) FILTER (landed_at - INTERVAL 72 HOUR > invoice_date) AS late_rows,
       CASE WHEN kept_rows = 0 THEN 'empty' WHEN kept_rows < 100 THEN 'low' ELSE 'ok' END AS status
FROM order_lines
GROUP BY source_file
