WITH @csv_sales
SELECT * EXCLUDE (amount) REPLACE (unit_price::DOUBLE AS unit_price), amount::DOUBLE AS total_price
FROM csv_sales
