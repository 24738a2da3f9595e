WITH @sales
SELECT date_trunc('hour', invoice_date) AS window_start, country, count(*) FILTER (NOT late) AS line_count,
       sum(IF(late, 0, amount))::DOUBLE AS revenue, count(*) FILTER (late) AS late_lines,
       sum(IF(late, amount, 0))::DOUBLE AS late_revenue
FROM (SELECT *, landed_at - INTERVAL 72 HOUR > invoice_date AS late FROM sales WHERE invoice_date IS NOT NULL)
GROUP BY ALL
