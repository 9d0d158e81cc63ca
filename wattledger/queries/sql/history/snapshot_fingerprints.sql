-- uses: model_runs
-- Numbers are printed as DuckDB prints them, which has no exponent from 0.0001 up to 1e16.
WITH lines AS (
    SELECT DISTINCT run_id, source_row, concat(
        'data_owner=', data_owner,
        '|input_name=', input_name,
        '|is_kill=', is_kill,
        '|line_item_num=', regexp_replace((line_item_num + 0)::VARCHAR, '\.0$', ''),
        '|notes=', notes,
        '|row_type=', row_type,
        '|section=', section,
        '|technology=', technology,
        '|value_date=', value_date,
        '|value_num=', regexp_replace((value_num + 0)::VARCHAR, '\.0$', ''),
        '|value_raw=', value_raw
    ) AS line
    FROM raw_inputs
),
hashes AS (
    SELECT run_id, left(sha256(string_agg(line, chr(10) ORDER BY line)), 12) AS content_hash, count(*) AS record_count
    FROM lines
    GROUP BY ALL
)
SELECT hashes.*, first(run_id) OVER (PARTITION BY project_id, content_hash ORDER BY pushed_at, run_id) AS same_as_run_id
FROM hashes
JOIN model_runs USING (run_id)
