@csv_lines,
csv_decoded AS (
    SELECT *,
           list_transform([invoice_no, stock_code, description, country], lambda raw: array_to_string(
               list_transform(
                   regexp_extract_all(raw, '(?s)\\[\\nt]|\\x[[:xdigit:]]{2}|\\u[[:xdigit:]]{4}|.'),
                   lambda t: CASE WHEN length(t) = 1 OR regexp_matches(t, '^.u[dD][89a-fA-F]') THEN t
                                  WHEN length(t) = 2 THEN translate(t[2], 'nt', chr(10) || chr(9))
                                  ELSE chr(('0x' || t[3:])::INT) END), '')) AS texts
    FROM csv_lines
    WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL
),
csv_sales AS MATERIALIZED (
    SELECT texts[1] AS invoice_no, texts[2] AS stock_code, texts[3] AS description, quantity, invoice_date,
           unit_price, customer_id, texts[4] AS country, quantity * unit_price AS amount
    FROM csv_decoded
)
