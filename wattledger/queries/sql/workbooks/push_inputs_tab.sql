-- uses: pushed_rows
WITH labelled AS (
    SELECT
        *,
        cell[1].trimmed ILIKE 'kill%' IS TRUE AS is_kill,
        regexp_replace(cell[1].trimmed[5:], '^[\s\pZ]*[-–]?[\s\pZ]*', '') AS killed_by,
        unnest(['Solar', 'Wind', 'Gas', 'BESS', 'DTC']) AS technology,
        unnest([cell[5], cell[6], cell[7], cell[8], cell[9]]) AS entry
    FROM pushed_rows
    WHERE tab = 'Inputs' AND is_skipped IS NOT TRUE AND cell[4].trimmed IS NOT NULL
)
SELECT
    workbook_id, source_row, technology, run_id,
    ifnull(row_section, 'Unknown') AS section,
    cell[4].trimmed AS input_name,
    if(is_kill, ifnull(nullif(killed_by, ''), 'KILL'), cell[1].trimmed) AS data_owner,
    cell[2].trimmed AS notes,
    is_kill,
    if(is_kill, 'kill', ifnull(rule_type, 'input')) AS row_type,
    cell[3].value_num AS line_item_num,
    entry.value_raw, entry.value_num, entry.value_date
FROM labelled
