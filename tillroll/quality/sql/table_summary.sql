WITH counted(table_name, row_count, complete_rows) AS (
    SELECT 'order_lines', count(*), (SELECT count(*) FROM order_lines WHERE COLUMNS(*) IS NOT NULL)
    FROM order_lines
    UNION ALL
    SELECT 'order_csv', count(*), (SELECT count(*) FROM order_csv WHERE COLUMNS(*) IS NOT NULL)
    FROM order_csv
    UNION ALL
    SELECT 'legacy_lines', count(*), (SELECT count(*) FROM legacy_lines WHERE COLUMNS(*) IS NOT NULL)
    FROM legacy_lines
    UNION ALL
    SELECT 'customer_loads', count(*), (SELECT count(*) FROM customer_loads WHERE COLUMNS(*) IS NOT NULL)
    FROM customer_loads
    UNION ALL
    SELECT 'product_loads', count(*), (SELECT count(*) FROM product_loads WHERE COLUMNS(*) IS NOT NULL)
    FROM product_loads
    UNION ALL
    SELECT 'country_tiers', count(*), (SELECT count(*) FROM country_tiers WHERE COLUMNS(*) IS NOT NULL)
    FROM country_tiers
)
SELECT table_name, row_count, row_count - complete_rows AS incomplete_rows, count(*)::INT AS column_count,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM counted
JOIN information_schema.columns USING (table_name)
GROUP BY ALL
