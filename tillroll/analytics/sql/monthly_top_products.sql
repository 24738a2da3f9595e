WITH @sales,
ranked AS (
    SELECT country, date_trunc('month', invoice_date)::DATE AS sale_month,
           row_number() OVER (PARTITION BY country, sale_month ORDER BY sum(amount) DESC, stock_code)::INT
               AS revenue_rank,
           stock_code, sum(amount)::DOUBLE AS revenue
    FROM sales
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY country, sale_month, stock_code
)
SELECT r.*, p.revenue_rank AS previous_rank, p.revenue AS previous_revenue
FROM ranked r
LEFT JOIN ranked p
    ON p.country IS NOT DISTINCT FROM r.country AND p.stock_code = r.stock_code
       AND p.sale_month + INTERVAL 1 MONTH = r.sale_month
WHERE r.revenue_rank <= 5
