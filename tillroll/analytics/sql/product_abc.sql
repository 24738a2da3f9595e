WITH @sales,
ranked AS (
    SELECT stock_code, sum(amount) AS own, row_number() OVER best AS revenue_rank,
           sum(own) OVER best AS held, sum(own) OVER () AS total
    FROM sales
    WHERE stock_code IS NOT NULL
    GROUP BY stock_code
    WINDOW best AS (ORDER BY sum(amount) DESC, stock_code)
)
SELECT stock_code, own::DOUBLE AS revenue, revenue_rank, held::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (held - own) * 100 < total * 80 THEN 'A' WHEN (held - own) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
