WITH scoped AS (
    SELECT
        *,
        if(source_row BETWEEN 157 AND 161, input_name, NULL) AS lease,
        if(source_row BETWEEN 163 AND 166, input_name, NULL) AS cover,
        if(source_row BETWEEN 169 AND 176, input_name, NULL) AS tax
    FROM raw_inputs
    WHERE section = 'OPEX'
)
SELECT
    run_id, technology,
    max(value_num) FILTER (lease = 'Toggle (Scheduled=1; Calculated=0)') AS land_lease_toggle,
    max(value_num) FILTER (lease = 'Average $ / Acre') AS dollar_per_acre,
    max(value_num) FILTER (lease = 'Total Acres') AS total_acres,
    max(value_num) FILTER (lease = 'Annual Escalator') AS land_lease_escalator,
    max(value_num) FILTER (cover = 'Replacement Cost') AS replacement_cost_usd,
    max(value_num) FILTER (cover = 'Estimated Yr1 Revenues') AS yr1_revenue_usd,
    max(value_num) FILTER (cover = 'Premium Per Replacement Cost + Revenues') AS premium_rate,
    max(value_num) FILTER (cover = 'Annual Premium') AS annual_premium_usd,
    max(value_num) FILTER (tax = 'COD Year') AS cod_year,
    max(value_num) FILTER (tax = 'Abatement Start Year (Accruals)') AS abatement_start_year,
    max(value_num) FILTER (tax = 'Abatement Tenor (Years)') AS abatement_tenor_years,
    max(value_num) FILTER (tax = 'Project Basis at SC') AS project_basis_at_sc_usd,
    max(value_num) FILTER (tax = 'Total Millage Rate') AS total_millage_rate,
    max(value_num) FILTER (tax = 'Millage Rate during Abatement') AS millage_rate_abatement,
    max(value_num) FILTER (tax = 'Annual Abatement Payment') AS annual_abatement_payment_usd,
    max(value_num) FILTER (tax = 'Annual AG Value Lost Payment') AS annual_ag_value_lost_usd,
    max(value_num) FILTER (source_row = 179) AS franchise_tax_pct_revenue,
    max(value_num) FILTER (input_name = '$/MWh') AS sleeve_fee_dollar_per_mwh
FROM scoped
GROUP BY ALL
