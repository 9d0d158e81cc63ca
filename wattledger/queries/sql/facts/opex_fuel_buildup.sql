-- uses: generation_monthly, opex_all_rates, stg_gas_opex
WITH terms AS (
    SELECT
        *,
        operating_year_num - 1 AS age,
        ifnull(monthly_generation_mwh, 0) * (mmbtu_per_mwh / 1000) * gas_effective_fuel_price_per_mmbtu
            * (1 + ifnull(fuel_price_escalation, 0)) ** age AS burned,
        trunk_ft_volume_mmbtu_day * trunk_reservation_rate * day(calendar_month_end)
            * (1 + ifnull(trunk_escalator, 0)) ** age AS trunk_line,
        lateral_ft_volume_mmbtu_day * lateral_reservation_rate * day(calendar_month_end)
            * (1 + ifnull(lateral_escalator, 0)) ** age AS lateral_line
    FROM generation_monthly
    LEFT JOIN opex_all_rates USING (run_id, technology)
    LEFT JOIN stg_gas_opex USING (run_id)
    WHERE technology = 'Gas'
)
SELECT
    run_id, technology, calendar_month_end,
    ifnull(round(burned + trunk_line + lateral_line, 2), 0) AS gas_fuel_monthly_usd
FROM terms
