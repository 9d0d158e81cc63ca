-- uses: capex_sheet_rows
SELECT run_id, technology, row_label, source_row, dollar_per_unit, total_usd
FROM capex_sheet_rows
WHERE row_type = 'forecast' AND technology IS NOT NULL AND dollar_per_unit IS NOT NULL AND total_usd > 0
    AND label_is_number IS NOT TRUE
QUALIFY source_row = min(source_row) OVER (PARTITION BY run_id, technology, row_label)
