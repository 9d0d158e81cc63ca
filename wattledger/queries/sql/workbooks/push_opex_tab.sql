-- uses: pushed_rows
SELECT
    workbook_id, source_row, run_id, row_technology AS technology,
    coalesce(
        nullif(rule_type, 'calculated'),
        if(cell[2].value_num IS NOT NULL AND cell[3].trimmed IS NOT NULL, 'line_item', NULL),
        rule_type,
        if(cell[3].trimmed IS NOT NULL AND ifnull(cell[5], cell[6]) IS NOT NULL, 'schedule_input', 'other')
    ) AS row_type,
    cell[3].trimmed AS row_label,
    if(cell[2].value_num IS NULL, cell[2].trimmed, NULL) AS unit_label,
    cell[2].value_num AS line_item_num,
    cell[4].plain_value AS flag_value,
    cell[5].plain_value AS pre_cod_value,
    cell[6].plain_value AS total_value
FROM pushed_rows
WHERE tab = 'Opex_Tool' AND source_row > 3 AND is_filled
