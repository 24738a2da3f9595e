WITH @sales,
daily AS (
    SELECT upper(regexp_replace(country, @outer_space, '', 'g')) AS country, invoice_date::DATE AS d,
           sum(amount) AS amount
    FROM sales
    WHERE invoice_date IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT country, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily
    GROUP BY country
)
SELECT country, sale_date, sum(IF(d = sale_date, amount, 0))::DOUBLE AS revenue,
       sum(IF(d > sale_date - 7, amount, 0))::DOUBLE AS revenue_7d,
       sum(IF(d > sale_date - 28, amount, 0))::DOUBLE AS revenue_28d, sum(amount)::DOUBLE AS revenue_to_date
FROM calendar
JOIN daily USING (country)
WHERE d <= sale_date
GROUP BY country, sale_date
