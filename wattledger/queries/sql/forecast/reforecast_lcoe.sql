-- uses: forecast_pairs, forecast_capital, reforecast_tax_basis, reforecast_depreciation, lcoe_facility
WITH shields AS (
    SELECT forecast_run_id, technology, sum(annual_dep_shield_usd) AS shield_usd
    FROM reforecast_depreciation
    GROUP BY ALL
),
amounts AS (
    SELECT
        forecast_run_id, run_id, ifnull(technology, 'Facility') AS technology,
        round(ifnull(sum(capital_usd), 0), 2) AS capex,
        round(ifnull(sum(net_itc_usd) FILTER (technology IN ('Solar', 'Wind', 'BESS')), 0), 2) AS credit,
        round(ifnull(sum(shield_usd), 0), 2) AS shield
    FROM forecast_pairs
    JOIN (SELECT run_id, technology FROM lcoe_facility WHERE technology <> 'Facility') AS plants USING (run_id)
    LEFT JOIN forecast_capital USING (forecast_run_id, technology)
    LEFT JOIN reforecast_tax_basis USING (forecast_run_id, technology)
    LEFT JOIN shields USING (forecast_run_id, technology)
    GROUP BY forecast_run_id, run_id, ROLLUP (plants.technology)
)
SELECT
    forecast_run_id, technology, run_id AS lcoe_run_id,
    round((capex + total_opex_usd - credit - shield) / nullif(lcoe_denominator, 0), 4) AS lcoe_usd_per_unit,
    lcoe_facility.lcoe_usd_per_unit AS model_lcoe_usd_per_unit,
    lcoe_denominator_unit,
    round(capex + total_opex_usd - credit - shield, 2) AS lcoe_numerator_usd,
    lcoe_denominator,
    capex AS total_capex_usd, total_opex_usd, credit AS total_itc_usd, shield AS total_dep_shield_usd
FROM amounts
JOIN lcoe_facility USING (run_id, technology)
