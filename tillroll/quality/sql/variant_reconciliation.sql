WITH @sales,
@basic_lines,
basic AS (
    SELECT customer_id, country, count(*) AS frequency, sum(amount) AS monetary, max(invoice_date) AS latest,
           count(*) - count(description) AS undescribed
    FROM basic_lines
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, country, count(*) AS frequency, sum(amount) AS monetary, max(invoice_date) AS latest
    FROM sales
    GROUP BY ALL
)
SELECT b.customer_id, b.country, b.frequency AS basic_frequency, coalesce(s.frequency, 0) AS strict_frequency,
       coalesce(b.monetary, 0)::DOUBLE AS basic_monetary, coalesce(s.monetary, 0)::DOUBLE AS strict_monetary,
       undescribed AS undescribed_lines, basic_frequency - strict_frequency - undescribed AS unpriced_lines,
       b.latest IS DISTINCT FROM s.latest AS recency_differs
FROM basic b
LEFT JOIN paid s ON b.customer_id = s.customer_id AND b.country IS NOT DISTINCT FROM s.country
WHERE basic_frequency > strict_frequency
