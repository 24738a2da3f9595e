WITH tested AS (
    SELECT 'product_loads' AS table_name, load_date, country, NULL::BIGINT AS customer_id, stock_code,
           unnest(['country', 'total_revenue', 'revenue_rank']) AS column_name,
           unnest([length(regexp_replace(country, @outer_space, '', 'g'))::DOUBLE, round(total_revenue, 2),
                   revenue_rank]) AS bad_value,
           unnest([2, 0, 1]) AS low, unnest([50, 1000000, 5]) AS high
    FROM product_loads
    UNION ALL
    SELECT 'customer_loads', load_date, country, customer_id, NULL,
           unnest(['monetary', 'frequency', 'customer_id', 'country']),
           unnest([round(monetary, 2)::DOUBLE, frequency, customer_id, length(country)]),
           unnest([0, 1, NULL, NULL]), unnest([10000000, 10000, NULL, NULL])
    FROM customer_loads
)
SELECT table_name, load_date, country, customer_id, stock_code, column_name,
       CASE WHEN bad_value IS NULL THEN 'not_null' WHEN column_name = 'country' THEN 'length' ELSE 'between' END
           AS test_name,
       bad_value
FROM tested
WHERE bad_value IS NULL OR bad_value NOT BETWEEN low AND high
