WITH @sales
SELECT country, stock_code, description,
       CASE country WHEN 'United Kingdom' THEN 'High' WHEN 'Germany' THEN 'Medium' WHEN 'France' THEN 'Low'
                    ELSE 'Unknown' END AS customer_tier,
       round(sum(amount), 2)::DOUBLE AS total_revenue, count(*) AS order_count,
       row_number() OVER (PARTITION BY country ORDER BY round(sum(amount), 2) DESC, stock_code, description)::INT
           AS revenue_rank
FROM sales
GROUP BY country, stock_code, description
QUALIFY revenue_rank <= 5
