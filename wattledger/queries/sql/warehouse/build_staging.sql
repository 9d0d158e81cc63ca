-- uses: model_runs, stg_model_controls, stg_project_timeline, stg_tax_attributes, stg_other_expenses, stg_gas_opex
-- uses: stg_dtc_opex, stg_operating_lcs, stg_seasonality, stg_capex_unit_cost
WITH plants_in_scope AS (
    SELECT DISTINCT run_id, technology, unnest([
        if(section = 'Capacities & Performance' AND source_row BETWEEN 24 AND 31, 'project_capacity', NULL),
        if(input_name IN ('Cumulative Deg. at UL', 'First Year BESS Deg.'), 'degradation', NULL),
        if(section = 'Underwriting & Financing Fees', 'financing_fees', NULL),
        if(source_row BETWEEN 124 AND 127, 'contingency', NULL),
        if(section = 'OPEX', 'opex_rates', NULL),
        if(section = 'OPEX' AND source_row BETWEEN 157 AND 161, 'land_lease', NULL),
        if(section = 'OPEX' AND source_row BETWEEN 163 AND 166, 'insurance', NULL),
        if(section = 'OPEX' AND source_row BETWEEN 169 AND 176, 'property_tax', NULL),
        if(section = 'OPEX' AND source_row = 179, 'franchise_tax', NULL)
    ]) AS topic
    FROM raw_inputs
    UNION
    SELECT run_id, technology, CASE
        WHEN row_type = 'calculated' AND row_label IN (
            'Covered O&M', 'Non-Covered O&M', 'Asset Management', 'Major Maintenance', 'O&M & Asset Management',
            'Generator Fixed O&M', 'Generator Variable O&M'
        ) THEN 'om_schedules'
        WHEN row_type IN ('calculated', 'schedule_input', 'total') AND row_label IN (
            'Utilized Land Lease Costs', 'Insurance', 'Property Taxes', 'Total Other Expenses', 'Fuel OpEx',
            'Inputted Wake Losses', 'Total Operating LCs'
        ) THEN 'opex_lifetime_totals'
    END
    FROM raw_opex
    WHERE technology IN ('Solar', 'Wind', 'Gas', 'BESS', 'DTC')
),
stored AS (
    SELECT run_id, topic FROM plants_in_scope
    UNION ALL SELECT run_id, 'model_controls' FROM stg_model_controls
    UNION ALL SELECT run_id, 'project_timeline' FROM stg_project_timeline
    UNION ALL SELECT run_id, 'tax_attributes' FROM stg_tax_attributes
    UNION ALL SELECT run_id, 'other_expenses' FROM stg_other_expenses
    UNION ALL SELECT run_id, 'gas_opex' FROM stg_gas_opex
    UNION ALL SELECT run_id, 'dtc_opex' FROM stg_dtc_opex
    UNION ALL SELECT run_id, 'operating_lcs' FROM stg_operating_lcs
    UNION ALL SELECT run_id, 'generation_seasonality' FROM stg_seasonality
    UNION ALL SELECT run_id, 'capex_unit_cost' FROM stg_capex_unit_cost
),
expected AS (
    SELECT run_id, unnest([
        'project_capacity', 'degradation', 'financing_fees', 'contingency', 'opex_rates', 'land_lease', 'insurance',
        'property_tax', 'franchise_tax', 'om_schedules', 'opex_lifetime_totals', 'model_controls', 'project_timeline',
        'tax_attributes', 'other_expenses', 'gas_opex', 'dtc_opex', 'operating_lcs', 'generation_seasonality',
        'capex_unit_cost'
    ]) AS topic
    FROM model_runs
)
SELECT run_id, 'stg_' || topic AS table_name, count(stored.run_id) AS row_count
FROM expected
LEFT JOIN stored USING (run_id, topic)
GROUP BY ALL
