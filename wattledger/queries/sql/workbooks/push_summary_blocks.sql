-- uses: pushed_rows, normalize_cells
WITH body AS (
    SELECT *, unnest(generate_series(if(block = 'Capex_Detail', 3, 2), 15))::INTEGER AS col_num
    FROM pushed_rows
    WHERE tab = 'Output_Summary' AND source_row > header_row AND cell[2].plain_value IS NOT NULL
)
SELECT DISTINCT ON (workbook_id, source_row, field)
    workbook_id, source_row, ifnull(caption, 'col_' || col_num) AS field, run_id, block AS section,
    cell[2].plain_value AS tech, cell[col_num].plain_value AS value
FROM body
LEFT JOIN (SELECT workbook_id, tab, row_num AS header_row, col_num, trimmed AS caption FROM normalize_cells)
    USING (workbook_id, tab, header_row, col_num)
ORDER BY col_num DESC
