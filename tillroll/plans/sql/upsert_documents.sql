WITH @accounts
SELECT customer_id, country, monetary::DOUBLE AS monetary, frequency, last_purchase,
       min(load_date) OVER account AS first_loaded, load_date AS last_loaded
FROM accounts
WINDOW account AS (PARTITION BY customer_id, country)
QUALIFY load_date = max(load_date) OVER account
