-- uses: reforecast_capex
SELECT DISTINCT forecast_run_id, lcoe_run_id, lcoe_run_id AS run_id FROM reforecast_capex
