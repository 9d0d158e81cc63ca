-- uses: pushed_rows, layout_rows
SELECT
    workbook_id, source_row, run_id, 'RLR_Table' AS section, category, metric,
    cell[4].plain_value AS budget, cell[5].plain_value AS current_forecast, cell[6].plain_value AS proposed_forecast
FROM (SELECT DISTINCT workbook_id, run_id, tab FROM pushed_rows WHERE tab = 'Output_Summary')
JOIN layout_rows USING (tab)
LEFT JOIN (SELECT workbook_id, tab, source_row, cell FROM pushed_rows) USING (workbook_id, tab, source_row)
WHERE source_row BETWEEN 2 AND 14
