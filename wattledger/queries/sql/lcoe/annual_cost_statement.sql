-- uses: monthly_ledger
SELECT
    run_id, technology, year(calendar_month_end) AS calendar_year,
    fsum(capex) AS capex_usd,
    fsum(opex) AS opex_usd,
    fsum(fuel) AS fuel_usd,
    fsum(credit) AS itc_usd,
    fsum(shield) AS dep_shield_usd,
    fsum(mwh) AS generation_mwh,
    sum(fsum(net_cost)) OVER (PARTITION BY run_id, technology ORDER BY calendar_year) AS cumulative_net_cost_usd
FROM monthly_ledger
GROUP BY run_id, technology, calendar_year
