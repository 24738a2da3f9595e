@sales,
contents AS MATERIALIZED (
    SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
)
