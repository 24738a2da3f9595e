SELECT unnest(['json', 'csv', 'orc']) AS target_format, *
FROM (
    SELECT 'product_revenue' AS collection, * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM product_loads
    UNION ALL BY NAME
    SELECT 'customer_rfm' AS collection, * REPLACE (monetary::DOUBLE AS monetary) FROM customer_loads
)
