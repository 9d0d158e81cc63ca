-- uses: pushed_rows
WITH register AS (
    SELECT *, (rule_type = 'group' AND cell[4].plain_value IS NULL) IS TRUE AS is_heading
    FROM pushed_rows
    WHERE tab = ' Sign Off Sheet'
),
headings AS (
    SELECT workbook_id, source_row, cell[3].trimmed AS heading FROM register WHERE is_heading
)
SELECT
    workbook_id, source_row, run_id,
    ifnull(heading, 'General') AS section_group,
    cell[2].plain_value AS input_id,
    cell[3].trimmed AS input_name,
    cell[4].plain_value AS project,
    cell[5].plain_value AS case_name,
    cell[6].plain_value AS date_of_input,
    cell[7].plain_value AS source_file,
    cell[8].plain_value AS department,
    cell[9].plain_value AS owner,
    cell[10].plain_value AS sign_off
FROM register
ASOF LEFT JOIN headings USING (workbook_id, source_row)
WHERE NOT is_heading AND input_name IS NOT NULL AND ifnull(input_id, project) IS NOT NULL
