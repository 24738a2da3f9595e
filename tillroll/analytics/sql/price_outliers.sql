WITH @sales,
usual AS (
    SELECT stock_code, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2]::DECIMAL(38, 4) AS usual
    FROM sales
    GROUP BY stock_code
    HAVING count(*) >= 10
)
SELECT invoice_no, stock_code, quantity, unit_price::DOUBLE AS unit_price, usual::DOUBLE AS usual_price,
       IF(sales.unit_price > usual, 'high', 'low') AS direction, (amount - quantity * usual)::DOUBLE AS revenue_effect
FROM sales
JOIN usual USING (stock_code)
WHERE sales.unit_price >= 10 * usual OR 10 * sales.unit_price::DECIMAL(38, 4) <= usual
