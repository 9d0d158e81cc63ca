-- uses: timeline_monthly, capex_monthly, opex_monthly, tax_credit_monthly, depreciation_macrs, generation_monthly
-- uses: run_horizons
-- All monthly facts of the plants that have a timeline, side by side.
SELECT
    run_id, technology, calendar_month_end,
    is_operation IS TRUE AS operates,
    date_diff('month', run_start, calendar_month_end) AS months_from_start,
    ifnull(monthly_capex_usd, 0) AS capex,
    ifnull(total_opex_monthly_usd - gas_fuel_monthly_usd, 0) AS opex,
    ifnull(gas_fuel_monthly_usd, 0) AS fuel,
    0 - ifnull(itc_benefit_usd, 0) AS credit,
    ifnull(depreciation_tax_shield_monthly_usd, 0) AS shield,
    ifnull(monthly_generation_mwh, 0) AS mwh,
    capex + opex - credit - shield AS net_cost
FROM timeline_monthly
FULL JOIN (SELECT * FROM capex_monthly SEMI JOIN timeline_monthly USING (run_id, technology))
    USING (run_id, technology, calendar_month_end)
LEFT JOIN opex_monthly USING (run_id, technology, calendar_month_end)
LEFT JOIN tax_credit_monthly USING (run_id, technology, calendar_month_end)
LEFT JOIN depreciation_macrs USING (run_id, technology, calendar_month_end)
LEFT JOIN generation_monthly USING (run_id, technology, calendar_month_end)
JOIN run_horizons USING (run_id)
