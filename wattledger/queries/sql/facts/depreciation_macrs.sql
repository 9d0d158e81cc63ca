-- uses: operating_months, tax_basis
SELECT
    run_id, technology, calendar_month_end,
    operating_year_num AS macrs_year_num,
    if(technology IN ('Solar', 'Wind', 'BESS'), '5-yr', '20-yr') AS macrs_class,
    round(
        ifnull(
            if(macrs_class = '5-yr', five_yr_macrs_basis_usd * five_yr_pct, twenty_yr_macrs_basis_usd * twenty_yr_pct),
            0
        ) * ifnull(effective_tax_rate, 0.21) / 12,
        4
    ) AS depreciation_tax_shield_monthly_usd
FROM operating_months
LEFT JOIN tax_basis USING (run_id, technology)
LEFT JOIN macrs_schedule ON year_num = operating_year_num
