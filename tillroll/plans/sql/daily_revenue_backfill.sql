WITH @sales
SELECT invoice_date::DATE AS sale_date, country, count(*) AS line_count, sum(amount)::DOUBLE AS revenue,
       sum(IF(late, 0, amount))::DOUBLE AS first_revenue, count(*) FILTER (late) AS late_lines,
       max(landed_at) AS last_landed_at
FROM (SELECT *, landed_at::DATE - invoice_date::DATE > 1 AS late FROM sales WHERE invoice_date IS NOT NULL)
GROUP BY ALL
