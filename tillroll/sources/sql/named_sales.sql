@sales,
named_sales AS (
    SELECT *
    FROM (SELECT * REPLACE (upper(regexp_replace(stock_code, @outer_space, '', 'g')) AS stock_code,
                            upper(regexp_replace(description, @outer_space, '', 'g')) AS description)
          FROM sales)
    WHERE stock_code <> '' AND description <> ''
)
