WITH @csv_lines
SELECT file_name, record_no, reason, record_text
FROM csv_judged
WHERE reason IS NOT NULL
