WITH @sales,
cohorts AS (
    SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(amount)::DOUBLE AS revenue
FROM sales
JOIN cohorts USING (customer_id)
WHERE invoice_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
