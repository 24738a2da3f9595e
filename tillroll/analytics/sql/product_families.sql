WITH RECURSIVE @named_sales,
spellings AS (SELECT stock_code, description, sum(amount) AS revenue FROM named_sales GROUP BY ALL),
links AS (
    SELECT DISTINCT a.stock_code, b.stock_code AS other FROM spellings a JOIN spellings b USING (description)
),
reach(stock_code, other) AS (
    SELECT * FROM links
    UNION
    SELECT r.stock_code, l.other FROM reach r JOIN links l ON l.stock_code = r.other
)
SELECT r.stock_code, min(other) AS family_code, count(DISTINCT other) AS family_size,
       sum(revenue)::DOUBLE AS family_revenue
FROM reach r
JOIN spellings s ON s.stock_code = r.other
GROUP BY r.stock_code
