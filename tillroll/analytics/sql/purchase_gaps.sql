WITH @sales,
gaps AS (
    SELECT *, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap
    FROM (SELECT DISTINCT customer_id, invoice_date::DATE AS d FROM sales WHERE invoice_date IS NOT NULL)
)
SELECT customer_id, count(*) AS purchase_days, max(d) AS last_date, avg(gap) AS mean_gap,
       median(gap)::DOUBLE AS median_gap, max(gap)::INT AS max_gap, last_date + ceil(median_gap)::INT AS due_date
FROM gaps
GROUP BY customer_id
HAVING count(*) > 1
