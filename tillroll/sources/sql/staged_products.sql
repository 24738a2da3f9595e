staged_products AS (
    SELECT load_date, upper(regexp_replace(country, @outer_space, '', 'g')) AS country, stock_code,
           upper(regexp_replace(description, @outer_space, '', 'g')) AS description, customer_tier,
           round(total_revenue, 2) AS total_revenue, order_count, revenue_rank AS product_rank
    FROM product_loads
)
