-- uses: forecast_pairs, forecast_capital, stg_tax_attributes, stg_fees
WITH unrounded AS (
    SELECT
        *,
        ifnull(capital_usd, 0) + ifnull(underwriting_fee_usd, 0) + ifnull(transfer_transaction_cost_usd, 0) AS basis,
        basis * ifnull(itc_eligibility_pct, 0) * ifnull(itc_rate, 0) AS gross,
        basis * (1 - ifnull(itc_rate, 0) * 0.5) AS depreciable
    FROM forecast_pairs
    JOIN stg_tax_attributes USING (run_id)
    LEFT JOIN stg_fees USING (run_id, technology)
    LEFT JOIN forecast_capital USING (forecast_run_id, technology)
)
SELECT
    forecast_run_id, technology, lcoe_run_id,
    ifnull(capital_usd, 0) AS forecast_capex_usd,
    round(basis, 2) AS itc_basis_usd,
    round(gross, 2) AS gross_itc_usd,
    round(gross * if(itc_ptc_transferred = 1, ifnull(itc_ptc_transfer_price, 1), 1), 2) AS net_itc_usd,
    round(depreciable, 2) AS depreciable_basis_usd,
    round(depreciable * ifnull(five_yr_macrs_basis, 0), 2) AS five_yr_macrs_basis_usd,
    round(depreciable * ifnull(twenty_yr_macrs_basis, 0), 2) AS twenty_yr_macrs_basis_usd,
    effective_tax_rate
FROM unrounded
