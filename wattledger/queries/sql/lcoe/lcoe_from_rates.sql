-- uses: timeline_monthly, capex_monthly, opex_monthly_from_rates, depreciation_straight_line, generation_monthly
-- uses: tax_basis_capex_only, costed_plants, stg_project_timeline, load_consumption
WITH lifetimes AS (
    SELECT
        run_id, technology,
        round(ifnull(fsum(total_opex_monthly_usd - gas_fuel_monthly_usd), 0), 2) AS opex,
        round(ifnull(fsum(gas_fuel_monthly_usd), 0), 2) AS fuel,
        round(ifnull(fsum(depreciation_tax_shield_monthly_usd), 0), 6) AS shield,
        ifnull(fsum(monthly_generation_mwh), 0) AS mwh,
        bool_or(timeline_monthly.operating_month_num = 1) AS completes
    FROM timeline_monthly
    LEFT JOIN opex_monthly_from_rates USING (run_id, technology, calendar_month_end)
    LEFT JOIN depreciation_straight_line USING (run_id, technology, calendar_month_end)
    LEFT JOIN generation_monthly USING (run_id, technology, calendar_month_end)
    GROUP BY ALL
),
ratios AS (
    SELECT
        *,
        round(ifnull(spent, 0), 2) AS capex,
        if(completes AND technology IN ('Solar', 'Wind', 'BESS'), abs(ifnull(net_itc_usd, 0)), 0) AS credit,
        capex + opex - credit - shield AS cost,
        if(technology IN ('Solar', 'Wind'), 'MWh', 'kW-mo') AS unit,
        if(unit = 'MWh', mwh, costed_mw * 1000 * (useful_life_years * 12)) AS units
    FROM lifetimes
    JOIN stg_project_timeline USING (run_id, technology)
    LEFT JOIN (SELECT run_id, technology, fsum(monthly_capex_usd) AS spent FROM capex_monthly GROUP BY ALL)
        USING (run_id, technology)
    LEFT JOIN tax_basis_capex_only USING (run_id, technology)
    LEFT JOIN costed_plants USING (run_id, technology)
),
with_facility AS (
    SELECT run_id, technology, unit, units, cost, capex, opex, credit, shield FROM ratios
    UNION ALL
    SELECT
        run_id, 'Facility', 'kW-mo', max(round(units, 2)) FILTER (technology = 'DTC'),
        sum(round(cost, 2)) + sum(fuel), sum(round(capex, 2)), sum(round(opex, 2)) + sum(fuel),
        sum(credit), sum(round(shield, 2))
    FROM ratios
    GROUP BY run_id
    HAVING bool_or(technology = 'DTC')
)
SELECT
    run_id, technology,
    round(cost / nullif(units, 0), 4) AS lcoe_usd_per_unit,
    unit AS lcoe_denominator_unit,
    round(cost, 2) AS lcoe_numerator_usd,
    round(units, 2) AS lcoe_denominator,
    round(capex, 2) AS total_capex_usd,
    round(opex, 2) AS total_opex_usd,
    round(credit, 2) AS total_itc_usd,
    round(shield, 2) AS total_dep_shield_usd,
    0::DOUBLE AS total_revenue_usd,
    if(technology = 'Facility', round(cost / nullif(ifnull(consumed_mwh, units), 0), 4), NULL) AS lcoe_by_consumption
FROM with_facility
LEFT JOIN load_consumption USING (run_id)
