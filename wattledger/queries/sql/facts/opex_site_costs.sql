-- uses: operating_months, stg_site_rates, opex_all_rates
WITH yearly AS (
    SELECT
        run_id, technology, calendar_month_end,
        if(technology IN ('Gas', 'DTC') OR land_lease_toggle <> 1, 0, land_lease_yr1_total)
            * (1 + ifnull(land_lease_escalator, 0)) ** age AS lease,
        if(
            technology = 'DTC',
            dtc_insurance_yr1 * (1 + ifnull(dtc_insurance_escalation, 0)) ** age,
            annual_premium_usd * (1 + ifnull(premium_rate, 0)) ** age
        ) AS premium,
        if(
            year(calendar_month_end) - round(abatement_start_year) BETWEEN 0 AND round(abatement_tenor_years) - 1,
            property_tax_full_annual - ifnull(annual_abatement_payment_usd, 0) - ifnull(annual_ag_value_lost_usd, 0),
            property_tax_full_annual
        ) AS tax
    FROM operating_months
    LEFT JOIN stg_site_rates USING (run_id, technology)
    LEFT JOIN opex_all_rates USING (run_id, technology)
)
SELECT
    run_id, technology, calendar_month_end,
    round(ifnull(lease, 0) / 12, 2) AS land_lease_monthly_usd,
    round(ifnull(premium, 0) / 12, 2) AS insurance_monthly_usd,
    round(ifnull(tax, 0) / 12, 2) AS property_tax_monthly_usd
FROM yearly
