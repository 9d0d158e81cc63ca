-- uses: lcoe_facility, stated_lcoe
WITH stated AS (
    SELECT
        run_id, technology,
        ifnull(max(lifetime_total) FILTER (metric = 'Capex'), 0) AS capex,
        ifnull(max(lifetime_total) FILTER (metric IN ('Opex', 'Opex_ex_Fuel')), 0) AS opex,
        ifnull(max(lifetime_total) FILTER (metric = 'Credit_Monetization'), 0) AS credit,
        ifnull(max(lifetime_total) FILTER (metric = 'Depreciation'), 0) AS depreciation,
        max(lifetime_total) FILTER (metric IN ('Generation', 'Capacity', 'DTC_Consumption')) AS quantity
    FROM raw_lcoe_calcs
    GROUP BY ALL
),
paired AS (
    SELECT
        *,
        if(lcoe_denominator <> 0, nullif(quantity, 0), NULL) AS units,
        total_capex_usd + total_opex_usd - total_itc_usd - total_dep_shield_usd AS cost
    FROM lcoe_facility
    JOIN stated USING (run_id, technology)
    JOIN stated_lcoe USING (run_id, technology)
),
effects AS (
    SELECT
        run_id, technology, lcoe_usd_per_unit AS computed_lcoe, workbook_lcoe,
        computed_lcoe - workbook_lcoe AS gap,
        (total_capex_usd - capex) / units AS capex_effect,
        (total_opex_usd - opex) / units AS opex_effect,
        (0 - total_itc_usd - credit) / units AS credit_effect,
        (0 - total_dep_shield_usd - depreciation) / units AS depreciation_effect,
        cost / lcoe_denominator - cost / units AS denominator_effect,
        (computed_lcoe - cost / lcoe_denominator) + ((capex + opex + credit + depreciation) / units - workbook_lcoe)
            AS unexplained_effect
    FROM paired
),
sized AS (
    SELECT *, list_transform(
        [capex_effect, opex_effect, credit_effect, depreciation_effect, denominator_effect, unexplained_effect],
        lambda effect: round(abs(effect), 6)
    ) AS sizes
    FROM effects
)
SELECT
    * EXCLUDE (sizes),
    if(
        round(abs(gap), 6) >= 0.01 AND unexplained_effect IS NOT NULL,
        ['capex', 'opex', 'credit', 'depreciation', 'denominator', 'unexplained'][list_position(sizes, list_max(sizes))],
        NULL
    ) AS main_cause
FROM sized
