WITH @sales,
@csv_sales,
@accounts,
purchases AS (
    SELECT 'web' AS channel, customer_id, amount, invoice_date FROM sales
    UNION ALL
    SELECT 'marketplace', customer_id, amount, invoice_date FROM csv_sales
    UNION ALL
    SELECT 'archive', customer_id, quantity * unit_price::DECIMAL(38, 4),
           make_timestamp(invoice_date_ns // 1000 - (invoice_date_ns % 1000 < 0)::INT)
    FROM legacy_lines
    WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL
    UNION ALL
    SELECT 'store', customer_id, coalesce(monetary, 0), last_purchase
    FROM accounts
    QUALIFY load_date = max(load_date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, sum(IF(channel = 'web', amount, 0))::DOUBLE AS web_spend,
       sum(IF(channel = 'marketplace', amount, 0))::DOUBLE AS marketplace_spend,
       sum(IF(channel = 'archive', amount, 0))::DOUBLE AS archive_spend,
       sum(IF(channel = 'store', amount, 0))::DOUBLE AS store_spend, sum(amount)::DOUBLE AS total_spend,
       count(DISTINCT channel)::INT AS channel_count, max(invoice_date) AS last_purchase
FROM purchases
GROUP BY customer_id
