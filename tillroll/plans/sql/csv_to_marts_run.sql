WITH @csv_sales,
@cleaned_tiers,
leaders AS (
    SELECT upper(regexp_replace(country, @outer_space, '', 'g')) AS cleaned,
           upper(regexp_replace(description, @outer_space, '', 'g')) AS top_product,
           round(sum(amount), 2) AS revenue
    FROM csv_sales
    GROUP BY country, stock_code, description
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY revenue DESC, stock_code, description) = 1
),
kept AS (
    SELECT upper(regexp_replace(country, @outer_space, '', 'g')) AS cleaned, round(sum(amount), 2) AS spend
    FROM csv_sales
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, max(invoice_date) DESC, country) = 1
),
buyers AS (
    SELECT cleaned, count(*) AS customer_count,
           ((sum(spend) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS avg_customer_spend
    FROM kept
    GROUP BY cleaned
)
SELECT cleaned AS country, top_product, revenue::DOUBLE AS total_revenue, tier, customer_count, world_region,
       avg_customer_spend
FROM leaders
LEFT JOIN buyers USING (cleaned)
LEFT JOIN cleaned_tiers USING (cleaned)
