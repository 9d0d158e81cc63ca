WITH all_pushes AS (
    SELECT 'raw_inputs' AS table_name, project_id, run_id, run_label, pushed_by, pushed_at FROM raw_inputs
    UNION SELECT 'raw_capex', project_id, run_id, run_label, pushed_by, pushed_at FROM raw_capex
    UNION SELECT 'raw_opex', project_id, run_id, run_label, pushed_by, pushed_at FROM raw_opex
    UNION SELECT 'raw_lcoe_calcs', project_id, run_id, run_label, pushed_by, pushed_at FROM raw_lcoe_calcs
)
SELECT DISTINCT ON (table_name, project_id) * FROM all_pushes ORDER BY pushed_at DESC, run_id DESC
