-- uses: normalize_cells, period_headers
SELECT
    workbook_id, tab, row_num::BIGINT AS source_row, period_key, period_date, plain_value AS value_text,
    if(regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), value_num, NULL) AS amount
FROM normalize_cells
JOIN period_headers USING (workbook_id, tab, col_num)
WHERE row_num > 3 AND plain_value IS NOT NULL
