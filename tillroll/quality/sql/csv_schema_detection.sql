WITH @csv_fields,
headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS column_name
    FROM csv_fields
    WHERE record_no = 0
),
kinds AS (
    SELECT h.*, r.cells[column_no] AS cell,
           CASE WHEN r.record_no IS NULL THEN NULL
                WHEN cell IS NULL THEN 'null'
                WHEN regexp_full_match(cell, '-?\d+') THEN 'integer'
                WHEN regexp_full_match(cell, '-?\d+\.\d+') THEN 'decimal'
                WHEN regexp_full_match(cell, @time_form)
                     AND try_strptime(cell, ['%m/%d/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) IS NOT NULL THEN 'timestamp'
                ELSE 'text' END AS kind
    FROM headers h
    LEFT JOIN csv_fields r ON r.file_name = h.file_name AND r.record_no > 0 AND len(r.fields) = h.width
)
SELECT file_name, column_no, column_name,
       count(*) FILTER (kind = 'null') AS null_count, count(*) FILTER (kind = 'integer') AS integer_count,
       count(*) FILTER (kind = 'decimal') AS decimal_count, count(*) FILTER (kind = 'timestamp') AS timestamp_count,
       count(*) FILTER (kind = 'text') AS text_count,
       CASE count(cell) WHEN 0 THEN 'empty' WHEN integer_count THEN 'integer'
                        WHEN integer_count + decimal_count THEN 'decimal' WHEN timestamp_count THEN 'timestamp'
                        ELSE 'string' END AS detected_type
FROM kinds
GROUP BY file_name, column_no, column_name
