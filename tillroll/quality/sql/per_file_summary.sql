WITH @csv_fields,
files AS (
    SELECT file_name, count(*) FILTER (record_no > 0) AS data_records,
           coalesce(any_value(fields) FILTER (record_no = 0), []) AS header
    FROM csv_fields
    GROUP BY file_name
)
SELECT file_name, data_records, len(header)::INT AS column_count,
       coalesce(array_to_string(list_filter(['CustomerID', 'InvoiceDate', 'Quantity', 'UnitPrice'],
                                            lambda c: NOT list_contains(header, c)), ','), '') AS missing_columns,
       CASE WHEN data_records = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns' ELSE 'ok' END
           AS status
FROM files
