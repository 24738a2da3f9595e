WITH loaded AS (
    SELECT 'product_revenue' AS table_name, load_date, total_revenue AS amount FROM product_loads
    UNION ALL
    SELECT 'customer_rfm', load_date, monetary FROM customer_loads
)
SELECT table_name, load_date, count(*) AS loaded_rows,
       lag(count(*), 1, 0) OVER (PARTITION BY table_name ORDER BY load_date) AS replaced_rows,
       coalesce(sum(amount), 0)::DOUBLE AS total_amount, IF(count(*) <= 10, 'low', 'ok') AS status
FROM loaded
GROUP BY table_name, load_date
