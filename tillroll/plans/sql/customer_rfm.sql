WITH @basic_lines
SELECT customer_id, country, sum(amount)::DOUBLE AS monetary, count(*) AS frequency,
       max(invoice_date) AS last_purchase
FROM basic_lines
GROUP BY ALL
