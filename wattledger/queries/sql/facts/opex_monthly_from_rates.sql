-- uses: operating_months, opex_site_costs, opex_fuel_buildup, opex_line_items_dated, opex_lc_schedule, opex_all_rates
WITH item_sums AS (
    SELECT run_id, technology, calendar_month_end, sum(amount_usd) AS items_usd FROM opex_line_items_dated GROUP BY ALL
),
costs AS (
    SELECT
        opex_site_costs.*,
        round(ifnull(items_usd, 0), 2) AS other_expenses_monthly_usd,
        ifnull(gas_fuel_monthly_usd, 0) AS gas_fuel_monthly_usd,
        round(ifnull(dtc_hv_maintenance_yr1, 0) * (1 + ifnull(dtc_hv_maintenance_escalation, 0)) ** age / 12, 2)
            AS dtc_hv_monthly_usd,
        lcs_monthly_usd
    FROM opex_site_costs
    JOIN operating_months USING (run_id, technology, calendar_month_end)
    JOIN opex_lc_schedule USING (run_id, technology, calendar_month_end)
    LEFT JOIN opex_fuel_buildup USING (run_id, technology, calendar_month_end)
    LEFT JOIN item_sums USING (run_id, technology, calendar_month_end)
    LEFT JOIN opex_all_rates USING (run_id, technology)
)
SELECT
    *,
    round(list_sum([*COLUMNS('_monthly_usd')]), 2) AS total_opex_monthly_usd,
    technology IN ('BESS', 'DTC') AND land_lease_monthly_usd = 0 AND insurance_monthly_usd = 0 AS has_missing_om_inputs
FROM costs
