-- uses: forecast_capex_inputs, stg_project_timeline
WITH current_models AS (
    SELECT project_id, last(run_id ORDER BY pushed_at, run_id) AS lcoe_run_id
    FROM stg_project_timeline
    WHERE run_type = 'current_forecast'
    GROUP BY ALL
)
SELECT
    run_id AS forecast_run_id, technology, major_category, forecast_date, lcoe_run_id, project_id, is_pre_cod_opex,
    monthly_spend_usd
FROM forecast_capex_inputs
JOIN current_models USING (project_id)
