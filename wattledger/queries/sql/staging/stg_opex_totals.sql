WITH scoped AS (
    SELECT
        run_id, technology, row_label,
        try_cast(regexp_extract(total_value, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS usd
    FROM raw_opex
    WHERE technology IN ('Solar', 'Wind', 'Gas', 'BESS', 'DTC') AND (
        row_type = 'calculated' AND row_label IN (
            'Covered O&M', 'Non-Covered O&M', 'Asset Management', 'Major Maintenance', 'O&M & Asset Management',
            'Generator Fixed O&M', 'Generator Variable O&M'
        )
        OR row_type IN ('calculated', 'schedule_input', 'total') AND row_label IN (
            'Utilized Land Lease Costs', 'Insurance', 'Property Taxes', 'Total Other Expenses', 'Fuel OpEx',
            'Inputted Wake Losses', 'Total Operating LCs'
        )
    )
)
SELECT
    run_id, technology,
    max(usd) FILTER (row_label = 'Covered O&M') AS covered_om_lifetime_usd,
    max(usd) FILTER (row_label = 'Non-Covered O&M') AS non_covered_om_lifetime_usd,
    max(usd) FILTER (row_label = 'Asset Management') AS asset_mgmt_lifetime_usd,
    max(usd) FILTER (row_label = 'Major Maintenance') AS major_maintenance_lifetime_usd,
    max(usd) FILTER (row_label = 'O&M & Asset Management') AS total_om_lifetime_usd,
    max(usd) FILTER (row_label = 'Generator Fixed O&M') AS gas_fixed_om_lifetime_usd,
    max(usd) FILTER (row_label = 'Generator Variable O&M') AS gas_variable_om_lifetime_usd,
    max(usd) FILTER (row_label = 'Utilized Land Lease Costs') AS land_lease_lifetime_usd,
    max(usd) FILTER (row_label = 'Insurance') AS insurance_lifetime_usd,
    max(usd) FILTER (row_label = 'Property Taxes') AS property_tax_lifetime_usd,
    max(usd) FILTER (row_label = 'Total Other Expenses') AS other_exp_lifetime_usd,
    max(usd) FILTER (row_label = 'Fuel OpEx') AS gas_fuel_lifetime_usd,
    max(usd) FILTER (row_label = 'Inputted Wake Losses') AS wake_losses_lifetime_usd,
    max(usd) FILTER (row_label = 'Total Operating LCs') AS operating_lcs_lifetime_usd
FROM scoped
GROUP BY ALL
