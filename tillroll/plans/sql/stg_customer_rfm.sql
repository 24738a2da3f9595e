WITH @staged_customers
SELECT * REPLACE (monetary::DOUBLE AS monetary)
FROM staged_customers
