WITH counts AS (
    SELECT upper(regexp_replace(country, @outer_space, '', 'g')) AS country, invoice_date::DATE AS sale_date,
           count(*) AS n
    FROM order_lines
    WHERE invoice_date IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT country, sale_date, coalesce(n, 0) AS n
    FROM (SELECT country,
                 unnest(generate_series(min(sale_date), (SELECT max(sale_date) FROM counts), INTERVAL 1 DAY))::DATE
                     AS sale_date
          FROM counts
          GROUP BY country)
    LEFT JOIN counts USING (country, sale_date)
)
SELECT d.country, d.sale_date, d.n AS line_count, median(e.n)::DOUBLE AS baseline,
       CASE WHEN baseline < 10 THEN 'sparse' WHEN d.n < baseline / 2 THEN 'low' WHEN d.n > baseline * 2 THEN 'high'
            ELSE 'ok' END AS status
FROM series d
JOIN series e ON e.country = d.country AND d.sale_date - e.sale_date IN (7, 14, 21, 28)
GROUP BY d.country, d.sale_date, d.n
HAVING count(*) = 4
