-- uses: stg_tax_attributes, stg_fees, costed_plants
-- The tax basis of every plant, once with and once without financing fees.
WITH bases AS (
    SELECT
        *,
        unnest([true, false]) AS with_fees,
        unnest([
            ifnull(sheet_capex_usd, 0) + ifnull(underwriting_fee_usd, 0) + ifnull(transfer_transaction_cost_usd, 0),
            ifnull(sheet_capex_usd, 0)
        ]) AS basis
    FROM stg_tax_attributes
    LEFT JOIN stg_fees USING (run_id, technology)
    LEFT JOIN costed_plants USING (run_id, technology)
),
unrounded AS (
    SELECT
        *,
        basis * ifnull(itc_eligibility_pct, 0) * ifnull(itc_rate, 0) AS gross,
        basis * (1 - ifnull(itc_rate, 0) * 0.5) AS depreciable
    FROM bases
)
SELECT
    run_id, technology, with_fees,
    round(basis, 2) AS itc_basis_usd,
    round(gross, 2) AS gross_itc_usd,
    round(gross * if(itc_ptc_transferred = 1, ifnull(itc_ptc_transfer_price, 1), 1), 2) AS net_itc_usd,
    round(depreciable, 2) AS depreciable_basis_usd,
    round(depreciable * ifnull(five_yr_macrs_basis, 0), 2) AS five_yr_macrs_basis_usd,
    round(depreciable * ifnull(twenty_yr_macrs_basis, 0), 2) AS twenty_yr_macrs_basis_usd,
    effective_tax_rate
FROM unrounded
