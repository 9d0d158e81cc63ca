-- uses: annual_cost_statement
WITH stated AS (
    SELECT run_id, technology, metric, year AS calendar_year, max(annual_value) AS workbook_value
    FROM raw_lcoe_calcs
    WHERE metric IN ('Capex', 'Opex', 'Opex_ex_Fuel', 'Fuel_Opex', 'Credit_Monetization', 'Depreciation', 'Generation')
    GROUP BY ALL
),
computed AS (
    SELECT
        series.run_id, series.technology, metric, calendar_year,
        sum(CASE metric
            WHEN 'Capex' THEN capex_usd
            WHEN 'Opex' THEN opex_usd + fuel_usd
            WHEN 'Opex_ex_Fuel' THEN opex_usd
            WHEN 'Fuel_Opex' THEN fuel_usd
            WHEN 'Credit_Monetization' THEN -itc_usd
            WHEN 'Depreciation' THEN -dep_shield_usd
            ELSE generation_mwh
        END) AS computed_value
    FROM (SELECT DISTINCT run_id, technology, metric FROM stated) AS series
    JOIN annual_cost_statement AS costs
        ON costs.run_id = series.run_id AND series.technology IN (costs.technology, 'Facility')
    GROUP BY ALL
)
SELECT
    run_id, technology, metric, calendar_year, workbook_value, computed_value,
    abs(coalesce(workbook_value, 0) - coalesce(computed_value, 0))
        <= 0.5 + 0.01 * abs(coalesce(workbook_value, 0)) AS is_match
FROM stated
FULL JOIN computed USING (run_id, technology, metric, calendar_year)
