WITH documents AS (
    SELECT 'product_revenue' AS collection, load_date, total_revenue AS amount,
           list_sum([country IS NULL, stock_code IS NULL, description IS NULL, customer_tier IS NULL,
                     total_revenue IS NULL, order_count IS NULL, revenue_rank IS NULL]::INT[]) AS missing
    FROM product_loads
    UNION ALL
    SELECT 'customer_rfm', load_date, monetary,
           list_sum([customer_id IS NULL, country IS NULL, monetary IS NULL, frequency IS NULL,
                     last_purchase IS NULL]::INT[])
    FROM customer_loads
)
SELECT collection, load_date, count(*) AS inserted,
       sum(count(*)) OVER (PARTITION BY collection ORDER BY load_date)::BIGINT AS total_documents,
       sum(missing)::BIGINT AS null_values, coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM documents
GROUP BY collection, load_date
