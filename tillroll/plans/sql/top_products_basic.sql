WITH @basic_lines
SELECT country, stock_code, description,
       CASE country WHEN 'United Kingdom' THEN 'High' WHEN 'Germany' THEN 'Medium' WHEN 'France' THEN 'Low' END
           AS customer_tier,
       sum(amount)::DOUBLE AS total_revenue, count(*) AS order_count,
       row_number() OVER (PARTITION BY country ORDER BY sum(amount) DESC, stock_code, description)::INT
           AS revenue_rank
FROM basic_lines
GROUP BY country, stock_code, description
QUALIFY revenue_rank <= 5
