WITH @versions
SELECT customer_id, country, monetary::DOUBLE AS monetary, frequency, last_purchase,
       md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       last_purchase AS updated_at, valid_from, valid_to
FROM versions
