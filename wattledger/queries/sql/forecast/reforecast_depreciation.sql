-- uses: reforecast_tax_basis
SELECT
    forecast_run_id, technology, year_num AS macrs_year_num, lcoe_run_id, macrs_class,
    round(
        if(macrs_class = '5-yr', five_yr_macrs_basis_usd * five_yr_pct, twenty_yr_macrs_basis_usd * twenty_yr_pct)
            * ifnull(effective_tax_rate, 0.21),
        2
    ) AS annual_dep_shield_usd
FROM (SELECT *, if(technology IN ('Solar', 'Wind', 'BESS'), '5-yr', '20-yr') AS macrs_class FROM reforecast_tax_basis)
JOIN macrs_schedule ON year_num <= if(macrs_class = '5-yr', 6, 21)
