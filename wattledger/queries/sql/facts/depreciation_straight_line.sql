-- uses: operating_months, tax_basis_capex_only
WITH classed AS (
    SELECT
        *,
        if(technology IN ('Solar', 'Wind', 'BESS'), 60, 240) AS term,
        ifnull(if(term = 60, five_yr_macrs_basis_usd, twenty_yr_macrs_basis_usd), 0) AS basis
    FROM operating_months
    LEFT JOIN tax_basis_capex_only USING (run_id, technology)
)
SELECT
    run_id, technology, calendar_month_end,
    if(operating_month_num <= term, operating_year_num, NULL) AS macrs_year_num,
    if(operating_month_num <= term, basis * ifnull(effective_tax_rate, 0.21) / term, 0)
        AS depreciation_tax_shield_monthly_usd
FROM classed
