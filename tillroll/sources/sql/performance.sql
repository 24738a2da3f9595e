@staged_products,
@staged_customers,
country_sums AS (
    SELECT load_date, country_match,
           IF(country_match = 'exact', country, upper(regexp_replace(country, @outer_space, '', 'g'))) AS compared,
           count(customer_id) AS customer_count,
           (sum(monetary) * 100)::HUGEINT AS spend, nullif(count(monetary), 0) AS spenders,
           sum(frequency) * 100 AS orders, nullif(count(frequency), 0) AS orderers
    FROM (SELECT *, unnest(['exact', 'normalized']) AS country_match FROM staged_customers)
    GROUP BY ALL
),
performance AS (
    SELECT p.load_date, p.country_match, p.country, description AS top_product,
           total_revenue::DOUBLE AS total_revenue, customer_count,
           sign(spend) * ((2 * abs(spend) + spenders) // (2 * spenders)) / 100 AS avg_customer_spend,
           sign(orders) * ((2 * abs(orders) + orderers) // (2 * orderers)) / 100 AS avg_order_frequency
    FROM (SELECT *, unnest(['exact', 'normalized']) AS country_match FROM staged_products WHERE product_rank = 1) p
    LEFT JOIN country_sums c
        ON c.load_date = p.load_date AND c.country_match = p.country_match AND c.compared = p.country
)
