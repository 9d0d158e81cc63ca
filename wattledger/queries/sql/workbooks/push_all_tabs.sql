-- uses: check_tabs, assign_run_ids, push_inputs_tab, push_capex_tab, push_opex_tab, push_annual_results
WITH records AS (
    SELECT workbook_id, 'Inputs' AS tab, source_row FROM push_inputs_tab
    UNION ALL SELECT workbook_id, 'CAPEX_Tool', source_row FROM push_capex_tab
    UNION ALL SELECT workbook_id, 'Opex_Tool', source_row FROM push_opex_tab
    UNION ALL SELECT workbook_id, '20yrLCOECalc', source_row FROM push_annual_results
)
SELECT
    workbook_id, tab, run_id,
    CASE WHEN NOT is_present THEN 'missing' WHEN count(source_row) = 0 THEN 'empty' ELSE 'loaded' END AS status,
    count(source_row) AS record_count,
    bool_or(status <> 'loaded') OVER (PARTITION BY workbook_id) AS any_error
FROM check_tabs
JOIN assign_run_ids USING (workbook_id)
LEFT JOIN records USING (workbook_id, tab)
WHERE tab IN ('Inputs', 'CAPEX_Tool', 'Opex_Tool', '20yrLCOECalc')
GROUP BY workbook_id, tab, run_id, is_present
