-- Every run that has inputs.
SELECT DISTINCT run_id, project_id, run_label, run_type, pushed_by, pushed_at
FROM raw_inputs
