SELECT invoice_no, stock_code, description, quantity,
       make_timestamp(((invoice_date_ns::HUGEINT - (invoice_date_ns % 1000 + 1000) % 1000) // 1000)::BIGINT)
           AS invoice_date,
       unit_price::DOUBLE AS unit_price, customer_id, country,
       make_timestamp(((exported_at_ns::HUGEINT - (exported_at_ns % 1000 + 1000) % 1000) // 1000)::BIGINT)
           AS exported_at
FROM legacy_lines
