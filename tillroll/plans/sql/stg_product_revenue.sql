WITH @staged_products
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue)
FROM staged_products
