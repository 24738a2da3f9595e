WITH @sales,
marked AS (
    SELECT *, coalesce(invoice_date - INTERVAL 30 MINUTE
                       > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date), true) AS opens
    FROM sales
    WHERE invoice_date IS NOT NULL
)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS last_sale, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoice_count, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS session_no FROM marked)
GROUP BY customer_id, session_no
