-- uses: reforecast_capex
SELECT forecast_run_id, technology, round(sum(monthly_spend_usd), 2) AS capital_usd
FROM reforecast_capex
WHERE NOT is_pre_cod_opex
GROUP BY ALL
