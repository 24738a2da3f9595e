csv_texts AS (
    SELECT file_name, record_no,
           coalesce(array_to_string(list_transform(regexp_extract_all(hex(raw_record), '..'),
                                                   lambda byte: chr(('0x' || byte)::INT)), ''), '') AS record_text
    FROM order_csv
),
csv_fields AS MATERIALIZED (
    SELECT *, list_transform(fields, lambda f: IF(f IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, f)) AS cells
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",]*))+') THEN
                   list_transform(regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
                                  lambda f: IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
               END AS fields
        FROM csv_texts
    )
)
