WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS turn
    FROM customer_loads
    GROUP BY load_date
),
taken AS (
    SELECT *
    FROM customer_loads
    JOIN loads USING (load_date)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, customer_id
                               ORDER BY monetary DESC, last_purchase DESC, country, frequency DESC) = 1
),
runs AS (
    SELECT customer_id, country, monetary, frequency, last_purchase, run,
           min(load_date) AS valid_from, max(turn) + 1 AS next_turn
    FROM (SELECT *, turn - row_number() OVER (PARTITION BY customer_id, country, monetary, frequency, last_purchase
                                              ORDER BY turn) AS run
          FROM taken)
    GROUP BY ALL
)
SELECT r.customer_id, r.country, r.monetary::DOUBLE AS monetary, r.frequency, r.last_purchase, r.valid_from,
       l.load_date AS valid_to,
       CASE WHEN t.turn IS NOT NULL THEN 'changed' WHEN l.turn IS NOT NULL THEN 'deleted' END AS closed_by
FROM runs r
LEFT JOIN loads l ON l.turn = r.next_turn
LEFT JOIN taken t ON t.turn = r.next_turn AND t.customer_id = r.customer_id
