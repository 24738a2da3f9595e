WITH cells AS (
    SELECT *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT d.column_name, count(c.column_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       IF(column_type = 'VARCHAR', count(*) FILTER (regexp_replace(cell, @outer_space, '', 'g') = ''), NULL)
           AS blank_count,
       IF(column_type = 'VARCHAR', min(length(cell)), NULL)::INT AS min_length,
       IF(column_type = 'VARCHAR', max(length(cell)), NULL)::INT AS max_length
FROM (DESCRIBE order_lines) d
LEFT JOIN cells c ON c.column_name = d.column_name
GROUP BY d.column_name, column_type
