-- uses: lcoe_component
WITH shocks AS (
    SELECT
        *,
        unnest(['capex', 'capex', 'opex', 'opex', 'output', 'output']) AS driver,
        unnest([-10, 10, -10, 10, -10, 10]) AS change_pct
    FROM lcoe_component
    WHERE lcoe_usd_per_unit IS NOT NULL
)
SELECT
    run_id, technology, driver, change_pct, lcoe_usd_per_unit AS base_lcoe,
    (
        (total_capex_usd - total_itc_usd - total_dep_shield_usd) * if(driver = 'capex', 1 + change_pct / 100, 1)
        + total_opex_usd * if(driver = 'opex', 1 + change_pct / 100, 1) - total_revenue_usd
    ) / nullif(lcoe_denominator * if(driver = 'output', 1 + change_pct / 100, 1), 0) AS shocked_lcoe
FROM shocks
