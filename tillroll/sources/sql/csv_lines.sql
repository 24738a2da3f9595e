@csv_fields,
csv_judged AS (
    SELECT *,
           try_strptime(cells[5], ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) AS sold_at,
           CASE WHEN fields IS NULL OR len(fields) <> 8 THEN 'fields'
                WHEN NOT regexp_full_match(cells[4], '-?\d{1,18}(\.0)?') THEN 'quantity'
                WHEN cells[5] IS NOT NULL AND (sold_at IS NULL OR NOT regexp_full_match(cells[5], @time_form))
                    THEN 'invoice_date'
                WHEN NOT regexp_full_match(cells[6], '-?\d{1,14}(\.\d{1,4})?') THEN 'unit_price'
                WHEN NOT regexp_full_match(cells[7], '-?\d{1,18}(\.0)?') THEN 'customer_id' END AS reason
    FROM csv_fields
    WHERE record_no > 0
),
csv_lines AS (
    SELECT cells[1] AS invoice_no, cells[2] AS stock_code, cells[3] AS description,
           try_cast(cells[4] AS BIGINT) AS quantity, sold_at AS invoice_date,
           try_cast(cells[6] AS DECIMAL(38, 4)) AS unit_price, try_cast(cells[7] AS BIGINT) AS customer_id,
           cells[8] AS country
    FROM csv_judged
    WHERE reason IS NULL
)
