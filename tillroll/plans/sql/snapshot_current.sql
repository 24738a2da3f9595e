WITH @versions,
latest AS (
    SELECT * FROM taken QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1
)
SELECT customer_id, v.country, v.monetary::DOUBLE AS monetary, v.frequency, v.valid_from,
       (SELECT count(*) FROM versions a WHERE a.customer_id = v.customer_id) AS version_count,
       v.country IS DISTINCT FROM l.country OR v.monetary IS DISTINCT FROM l.monetary
           OR v.frequency IS DISTINCT FROM l.frequency AS stale
FROM versions v
JOIN latest l USING (customer_id)
WHERE v.valid_to IS NULL
