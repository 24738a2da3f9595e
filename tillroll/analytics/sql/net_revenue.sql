SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS sold_units,
       sum(greatest(-quantity, 0))::BIGINT AS returned_units,
       sum(greatest(quantity, 0) * price)::DOUBLE AS gross_revenue,
       sum(greatest(-quantity, 0) * price)::DOUBLE AS refunds, sum(quantity * price)::DOUBLE AS net_revenue,
       returned_units / nullif(sold_units, 0) AS return_rate
FROM (SELECT *, unit_price::DECIMAL(38, 4) AS price FROM order_lines)
WHERE price > 0 AND quantity <> 0 AND customer_id IS NOT NULL AND description IS NOT NULL
  AND stock_code IS NOT NULL
GROUP BY stock_code
