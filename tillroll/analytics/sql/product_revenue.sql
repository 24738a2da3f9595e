WITH @sales
SELECT country, stock_code, description, round(sum(amount), 2)::DOUBLE AS total_revenue, count(*) AS order_count
FROM sales
GROUP BY ALL
