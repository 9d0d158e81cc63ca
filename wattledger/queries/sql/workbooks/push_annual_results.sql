-- uses: normalize_cells, assign_run_ids, layout_rows, pushed_rows
WITH years AS (
    SELECT workbook_id, run_id, tab, col_num, try_cast(regexp_extract(trimmed, '^[+-]?\d+') AS BIGINT) AS year
    FROM normalize_cells
    JOIN assign_run_ids USING (workbook_id)
    WHERE tab = '20yrLCOECalc' AND row_num = 5 AND col_num BETWEEN 7 AND 52 AND value_date IS NULL AND year <> 0
),
headlines AS (
    SELECT workbook_id, tab, source_row AS technology_first_row, cell[3].value_num AS lcoe_value FROM pushed_rows
)
SELECT
    workbook_id, source_row, col_num::BIGINT AS source_col, run_id, row_technology AS technology, metric, lcoe_value,
    cell[4].value_num AS lifetime_total,
    year,
    cell[col_num].value_num AS annual_value
FROM years
JOIN layout_rows USING (tab)
LEFT JOIN (SELECT workbook_id, tab, source_row, cell FROM pushed_rows) USING (workbook_id, tab, source_row)
LEFT JOIN headlines USING (workbook_id, tab, technology_first_row)
WHERE metric IS NOT NULL
