-- uses: model_runs
SELECT run_id, project_id, lag(run_id) OVER (PARTITION BY project_id ORDER BY pushed_at, run_id) AS previous_run_id
FROM model_runs
QUALIFY previous_run_id IS NOT NULL
