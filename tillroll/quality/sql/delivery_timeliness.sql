SELECT landing_date, count(DISTINCT source_file) AS file_count, count(landed_at) AS line_count,
       count(*) FILTER (invoice_date >= landing_date - 1) AS fresh_lines,
       CASE WHEN line_count = 0 THEN 'missing' WHEN fresh_lines = 0 THEN 'stale' ELSE 'ok' END AS status
FROM (SELECT unnest(generate_series(min(landed_at)::DATE, max(landed_at)::DATE, INTERVAL 1 DAY))::DATE
                 AS landing_date
      FROM order_lines)
LEFT JOIN order_lines ON landed_at::DATE = landing_date
GROUP BY landing_date
