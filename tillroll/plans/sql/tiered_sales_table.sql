WITH @sales
SELECT date_trunc('month', invoice_date)::DATE AS sale_month, invoice_no, stock_code, customer_id, country,
       round(amount, 2)::DOUBLE AS total_price,
       CASE country WHEN 'United Kingdom' THEN 'High' WHEN 'Germany' THEN 'Medium' WHEN 'France' THEN 'Low'
                    ELSE 'Unknown' END AS customer_tier,
       tier, world_region
FROM sales
LEFT JOIN country_tiers USING (country)
