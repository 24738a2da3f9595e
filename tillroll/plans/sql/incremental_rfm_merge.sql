WITH @sales
SELECT customer_id, country, sum(amount)::DOUBLE AS monetary, count(*) AS frequency,
       max(invoice_date) AS last_purchase, date_trunc('month', min(landed_at))::DATE AS first_batch,
       date_trunc('month', max(landed_at))::DATE AS last_batch
FROM sales
GROUP BY customer_id, country
