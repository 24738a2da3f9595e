SELECT customer_id, stock_code, bought_units, returned_units,
       held_units - bought_units + returned_units AS uncovered_units, held_units
FROM (
    SELECT customer_id, stock_code, sum(greatest(quantity, 0))::BIGINT AS bought_units,
           sum(greatest(-quantity, 0))::BIGINT AS returned_units,
           list_reduce([0] || list(quantity ORDER BY invoice_date, quantity DESC),
                       lambda held, moved: greatest(held + moved, 0)) AS held_units
    FROM order_lines
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY customer_id, stock_code
    HAVING min(quantity) < 0
)
