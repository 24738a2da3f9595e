WITH @sales,
@csv_sales,
@cleaned_tiers,
all_sales AS (
    SELECT 'web' AS channel, invoice_no, invoice_date AS sold_at, amount, stock_code, description, customer_id, country
    FROM sales
    UNION ALL
    SELECT 'marketplace', invoice_no, invoice_date, amount, stock_code, description, customer_id, country
    FROM csv_sales
    UNION ALL
    SELECT 'archive', invoice_no, make_timestamp(invoice_date_ns // 1000 - (invoice_date_ns % 1000 < 0)::INT),
           quantity * unit_price::DECIMAL(38, 4), stock_code, description, customer_id, country
    FROM legacy_lines
    WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL
),
cleaned_sales AS (
    SELECT * REPLACE (upper(regexp_replace(stock_code, @outer_space, '', 'g')) AS stock_code,
                      upper(regexp_replace(description, @outer_space, '', 'g')) AS description,
                      upper(regexp_replace(country, @outer_space, '', 'g')) AS country)
    FROM all_sales
)
SELECT channel, invoice_no, sold_at, amount::DOUBLE AS amount,
       md5(coalesce(stock_code, '_dbt_utils_surrogate_key_null_')) AS product_key, stock_code,
       first_value(description) OVER (PARTITION BY stock_code ORDER BY uses DESC, description) AS product_name,
       customer_id, min(sold_at) OVER (PARTITION BY customer_id) AS first_purchase, counted.country, world_region
FROM (SELECT *, count(*) OVER (PARTITION BY stock_code, description) AS uses FROM cleaned_sales) AS counted
LEFT JOIN cleaned_tiers ON cleaned_tiers.cleaned = counted.country
