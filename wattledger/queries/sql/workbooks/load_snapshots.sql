WITH lines AS (
    SELECT DISTINCT file_path, line_num, line_text, if(json_valid(line_text), line_text, NULL)::JSON AS record
    FROM landed_lines
),
judged AS (
    SELECT
        file_path,
        regexp_full_match(line_text, '[\s\pZ]*') AS is_blank,
        (
            json_type(record) = 'OBJECT'
            AND ifnull(json_type(record, '$.source_row'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND ifnull(json_type(record, '$.line_item_num'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND ((record ->> 'pushed_at') IS NULL OR try_cast(record ->> 'pushed_at' AS TIMESTAMP) IS NOT NULL)
        ) IS TRUE AS is_good,
        try_cast(regexp_extract(record ->> 'total_value', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            AS total
    FROM lines
)
SELECT
    file_path,
    count(*) FILTER (is_good) AS good_records,
    count(*) FILTER (NOT is_good AND NOT is_blank) AS bad_records,
    if(bad_records > 100, 'rejected', 'loaded') AS status,
    if(status = 'loaded', good_records, 0) AS loaded_rows,
    if(status = 'loaded', sum(total) FILTER (is_good), NULL) AS total_value_sum
FROM judged
GROUP BY file_path
