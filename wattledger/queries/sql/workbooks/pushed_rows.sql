-- uses: normalize_cells, assign_run_ids, layout_rows
-- One row per sheet row of a pushed workbook, with its cells by column number and the type that the rules give it.
WITH gathered AS (
    SELECT
        workbook_id, run_id, tab, row_num::BIGINT AS source_row,
        count(trimmed) > 0 AS is_filled,
        map_from_entries(list((col_num, normalize_cells))) AS cell
    FROM normalize_cells
    JOIN assign_run_ids USING (workbook_id)
    GROUP BY ALL
),
matches AS (
    SELECT workbook_id, tab, row_num::BIGINT AS source_row, arg_min(row_type, rule_id) AS rule_type
    FROM normalize_cells
    JOIN label_rules USING (tab, col_num)
    WHERE CASE match_kind
        WHEN 'equals' THEN trimmed = match_text
        WHEN 'starts' THEN starts_with(trimmed, match_text)
        ELSE contains(trimmed, match_text)
    END
    GROUP BY ALL
)
SELECT *
FROM gathered
LEFT JOIN matches USING (workbook_id, tab, source_row)
LEFT JOIN layout_rows USING (tab, source_row)
