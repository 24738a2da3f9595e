WITH @sales,
products AS (
    SELECT stock_code, date_trunc('month', invoice_date) AS m, sum(quantity) AS units,
           (sum(amount) * 10000)::HUGEINT AS amount
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(b.m, a.m + INTERVAL 1 MONTH)::DATE AS sale_month, a.amount AS earlier, b.amount AS later,
           a.amount * (b.units - a.units) // a.units AS volume
    FROM products a
    FULL JOIN products b ON a.stock_code IS NOT DISTINCT FROM b.stock_code AND a.m + INTERVAL 1 MONTH = b.m
)
SELECT sale_month, coalesce(sum(earlier), 0) / 10000 AS previous_revenue,
       coalesce(sum(volume), 0) / 10000 AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) / 10000 AS price_effect,
       sum(IF(earlier IS NULL, later, 0)) / 10000 AS entering_products,
       sum(IF(later IS NULL, -earlier, 0)) / 10000 AS leaving_products, coalesce(sum(later), 0) / 10000 AS revenue
FROM compared
WHERE sale_month > (SELECT min(m) FROM products) AND sale_month <= (SELECT max(m) FROM products)
GROUP BY sale_month
