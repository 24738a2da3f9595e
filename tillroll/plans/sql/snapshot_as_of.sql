WITH @versions
SELECT customer_id, v.country, v.monetary::DOUBLE AS monetary, v.frequency, v.valid_from, v.valid_to,
       (latest.monetary - v.monetary)::DOUBLE AS monetary_since
FROM versions v
JOIN versions latest USING (customer_id)
WHERE latest.valid_to IS NULL
  AND v.valid_from <= TIMESTAMP '2024-07-01' AND (v.valid_to IS NULL OR v.valid_to > TIMESTAMP '2024-07-01')
