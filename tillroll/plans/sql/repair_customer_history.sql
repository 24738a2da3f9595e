WITH taken AS (
    SELECT *
    FROM customer_loads, (VALUES (false, DATE '2024-07-01'), (true, DATE '2024-09-01')) sides(repaired, left_out)
    WHERE customer_id IS NOT NULL AND last_purchase IS NOT NULL AND load_date <> left_out
    QUALIFY row_number() OVER (PARTITION BY repaired, load_date, customer_id
                               ORDER BY monetary DESC, last_purchase DESC, country, frequency DESC) = 1
),
versions AS (
    SELECT repaired, customer_id, last_purchase AS valid_from,
           lead(last_purchase) OVER (PARTITION BY repaired, customer_id ORDER BY load_date) AS valid_to,
           load_date, country, monetary, frequency
    FROM taken t
    WHERE NOT EXISTS (SELECT 1 FROM taken e
                      WHERE e.repaired = t.repaired AND e.customer_id = t.customer_id AND e.load_date < t.load_date
                        AND e.last_purchase >= t.last_purchase)
),
states AS (
    SELECT * EXCLUDE (repaired), bool_or(repaired) AS is_repaired, count(*) AS histories FROM versions GROUP BY ALL
)
SELECT customer_id, valid_from, valid_to, load_date, country, monetary::DOUBLE AS monetary, frequency,
       CASE WHEN histories = 2 THEN 'kept'
            WHEN count(*) OVER (PARTITION BY customer_id, valid_from) = 2 THEN 'changed'
            WHEN is_repaired THEN 'added' ELSE 'removed' END AS change_kind
FROM states
QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY is_repaired DESC) = 1
