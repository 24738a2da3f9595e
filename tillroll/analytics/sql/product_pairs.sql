WITH @contents,
counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS baskets FROM contents)
SELECT a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS baskets_both, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       count(*) * (SELECT count(DISTINCT invoice_no) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
GROUP BY a.stock_code, b.stock_code, a.baskets, b.baskets
HAVING count(*) >= 3
