WITH @sales
SELECT country,
       row_number() OVER (PARTITION BY country ORDER BY round(sum(amount), 2) DESC, stock_code, description)::INT
           AS revenue_rank,
       stock_code, description, tier, round(sum(amount), 2)::DOUBLE AS total_revenue, count(*) AS order_count
FROM sales
LEFT JOIN country_tiers USING (country)
GROUP BY country, stock_code, description, tier
QUALIFY revenue_rank <= 5
