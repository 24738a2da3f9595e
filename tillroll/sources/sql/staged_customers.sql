staged_customers AS (
    SELECT *
    FROM (SELECT * REPLACE (round(monetary, 2) AS monetary) FROM customer_loads)
    QUALIFY row_number() OVER (PARTITION BY load_date, customer_id
                               ORDER BY monetary DESC, last_purchase DESC, country, frequency DESC) = 1
)
