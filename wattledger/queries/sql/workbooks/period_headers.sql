-- uses: normalize_cells
SELECT DISTINCT ON (workbook_id, tab, period_key)
    workbook_id, tab,
    ifnull(
        strftime(value_date, 'period_%Y_%m_%d'),
        trim(regexp_replace(lower(trimmed), '[^a-z0-9]+', '_', 'g'), '_')[:60]
    ) AS period_key,
    value_date AS period_date,
    col_num
FROM normalize_cells
WHERE row_num = 1 AND trimmed IS NOT NULL
    AND (tab = 'CAPEX_Tool' AND col_num >= 5 OR tab = 'Opex_Tool' AND col_num >= 7)
ORDER BY col_num DESC
