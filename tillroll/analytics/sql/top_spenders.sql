WITH @basic_lines
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id, country)::INT AS spend_rank, customer_id, country,
       sum(amount)::DOUBLE AS monetary, count(*) AS frequency, max(invoice_date) AS last_purchase
FROM basic_lines
GROUP BY customer_id, country
QUALIFY spend_rank <= 10
