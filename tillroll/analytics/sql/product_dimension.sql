WITH @named_sales
SELECT stock_code, md5(stock_code) AS product_key, first(description ORDER BY uses DESC, description) AS description,
       count(DISTINCT description) AS name_count, count(*) AS line_count, min(invoice_date) AS first_sold,
       max(invoice_date) AS last_sold
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS uses FROM named_sales)
GROUP BY stock_code
