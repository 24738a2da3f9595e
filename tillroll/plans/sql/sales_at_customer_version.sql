WITH @sales,
@versions
SELECT invoice_no, stock_code, s.customer_id, invoice_date, amount::DOUBLE AS amount, valid_from,
       v.country AS store_country, monetary::DOUBLE AS store_monetary
FROM sales s
ASOF LEFT JOIN versions v ON s.customer_id = v.customer_id AND s.invoice_date >= v.valid_from
