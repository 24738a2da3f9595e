WITH @sales,
measured AS (
    SELECT customer_id, (DATE '2025-01-01' - max(invoice_date)::DATE)::INT AS recency_days, count(*) AS frequency,
           sum(amount) AS spend, count(*) OVER () AS n
    FROM sales
    WHERE invoice_date IS NOT NULL
    GROUP BY customer_id
),
scored AS (
    SELECT customer_id, recency_days, frequency, spend::DOUBLE AS monetary,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
    FROM measured
)
SELECT *, concat(r_score, f_score, m_score) AS rfm_code
FROM scored
