-- uses: forecast_pairs, opex_monthly
SELECT
    forecast_run_id, technology, lcoe_run_id,
    round(fsum(total_opex_monthly_usd), 2) AS total_opex_usd,
    round(fsum(gas_fuel_monthly_usd), 2) AS gas_fuel_usd,
    round(total_opex_usd - gas_fuel_usd, 2) AS opex_ex_fuel_usd
FROM forecast_pairs
JOIN opex_monthly USING (run_id)
GROUP BY forecast_run_id, technology, lcoe_run_id
