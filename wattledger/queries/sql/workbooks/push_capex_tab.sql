-- uses: pushed_rows, sheet_period_values
WITH months AS (
    SELECT workbook_id, tab, source_row, count(amount) AS amounts, sum(amount) AS period_sum
    FROM sheet_period_values
    WHERE period_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    workbook_id, source_row, run_id, row_technology AS technology,
    ifnull(rule_type, if(cell[2].trimmed IS NOT NULL AND cell[4] IS NOT NULL, 'forecast', 'header')) AS row_type,
    cell[2].trimmed AS row_label,
    cell[1].trimmed AS row_category,
    cell[3].plain_value AS dollar_per_unit,
    cell[4].plain_value AS total_usd,
    ifnull(amounts, 0) AS period_count,
    period_sum
FROM pushed_rows
LEFT JOIN months USING (workbook_id, tab, source_row)
WHERE tab = 'CAPEX_Tool' AND source_row > 3 AND is_filled
