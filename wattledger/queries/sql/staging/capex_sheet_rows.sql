-- The capex tab without its months, and with its text read as numbers where it is one.
SELECT DISTINCT
    run_id, technology, source_row, row_type, row_label, dollar_per_unit,
    try_cast(regexp_extract(total_usd, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS total_usd,
    regexp_full_match(row_label, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS label_is_number
FROM raw_capex
