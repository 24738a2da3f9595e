WITH @staged_products,
@staged_customers,
loads AS (SELECT load_date FROM product_loads UNION SELECT load_date FROM customer_loads),
of_products AS (
    SELECT load_date,
           count(*) FILTER (country IS NULL) AS "products country not_null",
           count(*) FILTER (length(country) NOT BETWEEN 2 AND 50) AS "products country length",
           count(*) FILTER (total_revenue IS NULL) AS "products total_revenue not_null",
           count(*) FILTER (total_revenue NOT BETWEEN 0 AND 1000000) AS "products total_revenue between",
           count(*) FILTER (total_revenue < 0) AS "products total_revenue not_negative",
           count(*) FILTER (product_rank IS NULL) AS "products product_rank not_null",
           count(*) FILTER (product_rank NOT BETWEEN 1 AND 5) AS "products product_rank between",
           count(*) FILTER (product_rank > 5) AS "products product_rank at_most_5"
    FROM staged_products
    GROUP BY load_date
),
of_customers AS (
    SELECT load_date,
           count(*) FILTER (customer_id IS NULL) AS "customers customer_id not_null",
           count(DISTINCT customer_id) FILTER (copies > 1) AS "customers customer_id unique",
           count(*) FILTER (country IS NULL) AS "customers country not_null",
           count(*) FILTER (monetary IS NULL) AS "customers monetary not_null",
           count(*) FILTER (monetary NOT BETWEEN 0 AND 10000000) AS "customers monetary between",
           count(*) FILTER (frequency IS NULL) AS "customers frequency not_null",
           count(*) FILTER (frequency NOT BETWEEN 1 AND 10000) AS "customers frequency between"
    FROM (SELECT *, count(*) OVER (PARTITION BY load_date, customer_id) AS copies FROM staged_customers)
    GROUP BY load_date
)
SELECT load_date, split_part(test, ' ', 1) AS model_name, split_part(test, ' ', 2) AS column_name,
       split_part(test, ' ', 3) AS test_name, coalesce(found, 0) AS failures, coalesce(found, 0) = 0 AS passed
FROM (SELECT * FROM loads LEFT JOIN of_products USING (load_date) LEFT JOIN of_customers USING (load_date))
UNPIVOT INCLUDE NULLS (found FOR test IN (COLUMNS(* EXCLUDE (load_date))))
