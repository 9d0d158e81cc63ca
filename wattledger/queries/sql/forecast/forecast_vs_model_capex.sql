-- uses: reforecast_capex, forecast_pairs, capex_monthly
WITH forecast AS (
    SELECT forecast_run_id, technology, forecast_date AS calendar_month_end, lcoe_run_id, sum(monthly_spend_usd) AS usd
    FROM reforecast_capex
    WHERE NOT is_pre_cod_opex
    GROUP BY ALL
)
SELECT
    forecast_run_id, technology, calendar_month_end, lcoe_run_id,
    ifnull(usd, 0) AS forecast_capex_usd,
    ifnull(monthly_capex_usd, 0) AS model_capex_usd,
    sum(ifnull(usd, 0)) OVER to_date AS cumulative_forecast_usd,
    sum(ifnull(monthly_capex_usd, 0)) OVER to_date AS cumulative_model_usd
FROM forecast
FULL JOIN (FROM forecast_pairs JOIN capex_monthly USING (run_id))
    USING (forecast_run_id, technology, calendar_month_end, lcoe_run_id)
WINDOW to_date AS (PARTITION BY forecast_run_id, technology ORDER BY calendar_month_end)
