WITH RECURSIVE @contents,
baskets AS (SELECT count(DISTINCT invoice_no) AS n FROM contents),
occurrences(invoice_no, codes) AS (
    SELECT invoice_no, [stock_code] FROM contents
    UNION ALL
    SELECT o.invoice_no, list_append(o.codes, c.stock_code)
    FROM occurrences o
    JOIN contents c ON c.invoice_no = o.invoice_no AND c.stock_code > o.codes[-1]
    QUALIFY count(*) OVER (PARTITION BY o.codes, c.stock_code) * 500 >= greatest(5000, (SELECT n FROM baskets))
)
SELECT array_to_string(codes, '|') AS stock_codes, len(codes)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(codes) > 1
GROUP BY codes
