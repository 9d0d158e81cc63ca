-- uses: distinct_records
SELECT
    run_id, table_name, class_name,
    if(table_name = 'raw_inputs', count(DISTINCT source_row), count(*)) AS record_count,
    count(DISTINCT source_row) FILTER (is_kill) AS killed_count
FROM distinct_records
GROUP BY run_id, table_name, class_name
