WITH @sales,
going AS (
    SELECT stock_code, invoice_date::DATE AS d, unit_price,
           sum(sum(quantity)) OVER (PARTITION BY stock_code, d) AS units
    FROM sales
    WHERE invoice_date IS NOT NULL AND stock_code IS NOT NULL
    GROUP BY stock_code, d, unit_price
    QUALIFY row_number() OVER (PARTITION BY stock_code, d ORDER BY count(*) DESC, unit_price DESC) = 1
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY d)
              - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY d) AS run
    FROM going
)
SELECT stock_code, min(d) AS valid_from, lead(min(d)) OVER (PARTITION BY stock_code ORDER BY min(d)) AS valid_to,
       unit_price::DOUBLE AS unit_price, count(*) AS selling_days, sum(units)::BIGINT AS units
FROM runs
GROUP BY stock_code, runs.unit_price, run
