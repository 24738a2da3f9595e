WITH @performance
SELECT load_date, compared AS country, customer_count,
       sign(spend) * ((2 * abs(spend) + spenders) // (2 * spenders)) / 100 AS avg_customer_spend,
       sign(orders) * ((2 * abs(orders) + orderers) // (2 * orderers)) / 100 AS avg_order_frequency
FROM country_sums
WHERE country_match = 'normalized'
