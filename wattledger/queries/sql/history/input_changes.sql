-- uses: run_successions
WITH cells AS (
    SELECT DISTINCT run_id AS of_run, technology, source_row, input_name, value_raw FROM raw_inputs
)
SELECT
    run_id, technology, source_row, project_id, previous_run_id,
    CASE WHEN earlier.of_run IS NULL THEN 'added' WHEN later.of_run IS NULL THEN 'removed' ELSE 'changed' END AS change,
    later.input_name, earlier.input_name AS previous_input_name,
    later.value_raw, earlier.value_raw AS previous_value_raw
FROM (FROM run_successions JOIN cells ON of_run = run_id) AS later
FULL JOIN (FROM run_successions JOIN cells ON of_run = previous_run_id) AS earlier
    USING (run_id, technology, source_row, project_id, previous_run_id)
WHERE later.input_name IS DISTINCT FROM earlier.input_name OR later.value_raw IS DISTINCT FROM earlier.value_raw
