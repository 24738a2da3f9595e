WITH @sales
SELECT customer_id, invoice_no, min(invoice_date) AS invoice_time, count(*) AS line_count,
       count(DISTINCT stock_code) AS product_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS invoice_total, row_number() OVER life AS order_no,
       (sum(sum(amount)) OVER life)::DOUBLE AS running_spend
FROM sales
WHERE invoice_no IS NOT NULL
GROUP BY customer_id, invoice_no
WINDOW life AS (PARTITION BY customer_id ORDER BY min(invoice_date), invoice_no)
