SELECT date_trunc('month', landed_at)::DATE AS landing_month,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN description IS NULL THEN 'no_description'
            WHEN quantity < 0 THEN 'return' WHEN coalesce(quantity, 0) = 0 THEN 'no_quantity'
            WHEN coalesce(unit_price, 0) <= 0 THEN 'no_price' ELSE 'kept' END AS outcome,
       count(*) AS line_count, coalesce(sum(quantity * unit_price::DECIMAL(38, 4)), 0)::DOUBLE AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY landing_month) AS line_share
FROM order_lines
GROUP BY landing_month, outcome
