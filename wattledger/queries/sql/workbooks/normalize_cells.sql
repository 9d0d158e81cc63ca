SELECT DISTINCT
    workbook_id, tab, row_num, col_num,
    nullif(regexp_replace(cell_text, '^[\s\v\pZ\x{85}\x{FEFF}]+|[\s\v\pZ\x{85}\x{FEFF}]+$', '', 'g'), '') AS trimmed,
    if(cell_text IN ('', 'N/A'), NULL, cell_text) AS plain_value,
    if(upper(trimmed) = 'N/A', NULL, trimmed) AS value_raw,
    if(kind = 'date', NULL, try_cast(regexp_extract(trimmed, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE))
        AS value_num,
    if(kind = 'date', try_cast(cell_text AS DATE), NULL) AS value_date
FROM sheet_cells
