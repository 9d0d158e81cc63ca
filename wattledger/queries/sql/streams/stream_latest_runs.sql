-- uses: model_runs
SELECT DISTINCT ON (project_id, run_type) project_id, run_type, run_id, run_label, pushed_by, pushed_at
FROM model_runs
ORDER BY pushed_at DESC, run_id DESC
