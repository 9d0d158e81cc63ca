-- uses: stated_lcoe
WITH lineages AS (
    SELECT run_id, project_id, pushed_at
    FROM raw_lcoe_calcs
    GROUP BY run_id, project_id, pushed_at
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, pushed_at, project_id) = 1
),
runs AS (
    SELECT run_id, first(run_id) OVER (PARTITION BY project_id ORDER BY pushed_at, run_id) AS baseline_run_id
    FROM lineages
),
baselines AS (
    SELECT run_id AS baseline_run_id, technology, workbook_lcoe AS expected_lcoe FROM stated_lcoe
)
SELECT
    run_id, technology, baseline_run_id, workbook_lcoe, expected_lcoe,
    abs(workbook_lcoe - expected_lcoe) < 0.01 AS is_match
FROM stated_lcoe
JOIN runs USING (run_id)
LEFT JOIN baselines USING (baseline_run_id, technology)
