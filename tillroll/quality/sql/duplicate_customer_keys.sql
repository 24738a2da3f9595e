SELECT load_date, customer_id, row_count, count(*) AS distinct_rows, count(DISTINCT country) AS country_count,
       max(monetary)::DOUBLE AS kept_monetary, (sum(monetary) - max(monetary))::DOUBLE AS dropped_monetary
FROM (SELECT DISTINCT *, count(*) OVER (PARTITION BY load_date, customer_id) AS row_count FROM customer_loads)
WHERE customer_id IS NOT NULL AND row_count > 1
GROUP BY ALL
