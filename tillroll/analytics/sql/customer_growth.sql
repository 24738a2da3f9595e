WITH @sales,
active AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS m
    FROM sales
    WHERE invoice_date IS NOT NULL
),
states AS (
    SELECT sale_month, customer_id, bool_or(m = sale_month) AS buys, bool_or(m < sale_month) AS bought,
           bool_or(m = sale_month - INTERVAL 1 MONTH) AS just_bought
    FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS sale_month FROM active)
    JOIN active ON m <= sale_month
    GROUP BY sale_month, customer_id
)
SELECT sale_month, count(*) FILTER (buys) AS active_customers,
       count(*) FILTER (buys AND NOT bought) AS new_customers,
       count(*) FILTER (buys AND just_bought) AS retained_customers,
       count(*) FILTER (buys AND bought AND NOT just_bought) AS won_back_customers,
       count(*) FILTER (just_bought AND NOT buys) AS lapsed_customers
FROM states
GROUP BY sale_month
