-- uses: pushed_rows
WITH labelled AS (
    SELECT
        *,
        cell[4].trimmed AS metric_label,
        metric_label ILIKE 'ctg%' AS is_ctg,
        (metric_label)
            .regexp_replace('(?i)^ctg[\s\pZ]+', '')
            .regexp_replace('(?s)[\s\pZ]*\(.*?\)[\s\pZ]*', '', 'g')
            .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            .lower()
            .regexp_replace('[\s\pZ]+', '_', 'g')
            .regexp_replace('[^a-z0-9_]', '', 'g') AS slug
    FROM pushed_rows
    WHERE tab IN ('Solar_Pro_Forma', 'Wind_Pro_Forma', 'BESS_Pro_Forma', 'Gas_Pro_Forma')
        AND source_row BETWEEN 3 AND 13
)
SELECT
    workbook_id, split_part(tab, '_', 1) AS technology, source_row, run_id, metric_label,
    if(is_ctg, 'ctg_', '') || slug AS metric_key, is_ctg, cell[5].value_num AS value
FROM labelled
WHERE metric_label IS NOT NULL
