WITH expected AS (
    SELECT workbook_id, unnest([
        'Inputs', 'CAPEX_Tool', 'Opex_Tool', '20yrLCOECalc', 'Output_Summary', ' Sign Off Sheet',
        'Solar_Pro_Forma', 'Wind_Pro_Forma', 'BESS_Pro_Forma', 'Gas_Pro_Forma'
    ]) AS tab
    FROM pushes
)
SELECT
    workbook_id, tab, count(row_num) > 0 AS is_present, max(row_num) AS last_row, max(col_num) AS last_col,
    bool_and(is_present) OVER (PARTITION BY workbook_id) AS is_ready
FROM expected
LEFT JOIN sheet_cells USING (workbook_id, tab)
GROUP BY workbook_id, tab
