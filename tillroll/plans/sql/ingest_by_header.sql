WITH @csv_fields,
named AS (
    SELECT r.file_name, r.record_no,
           list_transform(['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
                           'CustomerID', 'Country'], lambda name: r.cells[list_position(h.fields, name)]) AS cells
    FROM csv_fields r JOIN csv_fields h ON h.file_name = r.file_name AND h.record_no = 0
    WHERE r.record_no > 0 AND len(r.fields) = len(h.fields)
      AND list_has_all(h.fields, ['CustomerID', 'Quantity', 'InvoiceDate'])
),
typed AS (
    SELECT file_name, record_no, cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description,
           try_cast(cells[4] AS BIGINT) AS quantity,
           try_strptime(cells[5], ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS invoice_date,
           try_cast(cells[6] AS DECIMAL(38, 4))::DOUBLE AS unit_price, try_cast(cells[7] AS BIGINT) AS customer_id,
           cells[8] AS country, cells
    FROM named
)
SELECT * EXCLUDE (cells)
FROM typed
WHERE quantity > 0 AND regexp_full_match(cells[4], '-?\d{1,18}(\.0)?')
  AND regexp_full_match(cells[7], '-?\d{1,18}(\.0)?')
  AND (cells[5] IS NULL OR invoice_date IS NOT NULL AND regexp_full_match(cells[5], @time_form))
  AND (cells[6] IS NULL OR regexp_full_match(cells[6], '-?\d{1,14}(\.\d{1,4})?'))
