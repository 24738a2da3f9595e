SELECT * REPLACE (unit_price::DOUBLE AS unit_price)
FROM (SELECT DISTINCT * EXCLUDE (source_file, landed_at) FROM order_lines)
