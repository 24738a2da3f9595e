taken AS (
    SELECT *
    FROM customer_loads
    WHERE customer_id IS NOT NULL AND last_purchase IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, customer_id
                               ORDER BY monetary DESC, last_purchase DESC, country, frequency DESC) = 1
),
versions AS (
    SELECT *, last_purchase AS valid_from,
           lead(last_purchase) OVER (PARTITION BY customer_id ORDER BY load_date) AS valid_to
    FROM taken t
    WHERE NOT EXISTS (SELECT 1 FROM taken e
                      WHERE e.customer_id = t.customer_id AND e.load_date < t.load_date
                        AND e.last_purchase >= t.last_purchase)
)
