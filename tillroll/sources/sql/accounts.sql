accounts AS (
    SELECT *
    FROM customer_loads
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, customer_id, country
                               ORDER BY monetary DESC, last_purchase DESC, frequency DESC) = 1
)
