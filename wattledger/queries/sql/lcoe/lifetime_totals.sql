-- uses: monthly_ledger, costed_plants, stg_project_timeline
SELECT
    run_id, technology,
    round(fsum(capex), 2) AS total_capex_usd,
    round(fsum(opex), 2) AS total_opex_usd,
    round(fsum(fuel), 2) AS total_fuel_usd,
    abs(sum(credit)) AS total_itc_usd,
    round(fsum(shield), 4) AS total_dep_shield_usd,
    0::DOUBLE AS total_revenue_usd,
    fsum(mwh) AS lifetime_generation_mwh,
    count(*) FILTER (operates) AS operating_months,
    costed_mw AS installed_capacity_mw,
    useful_life_years
FROM monthly_ledger
JOIN stg_project_timeline USING (run_id, technology)
LEFT JOIN costed_plants USING (run_id, technology)
GROUP BY ALL
