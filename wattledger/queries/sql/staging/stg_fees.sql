WITH scoped AS (
    SELECT *, section = 'Underwriting & Financing Fees' AS is_fee, source_row BETWEEN 124 AND 127 AS is_reserve
    FROM raw_inputs
)
SELECT
    run_id, technology,
    max(value_num) FILTER (is_fee AND input_name = 'Underwriting Fee') AS underwriting_fee_usd,
    max(value_num) FILTER (is_fee AND input_name = 'Transfer Transaction Cost (incl. Legal)')
        AS transfer_transaction_cost_usd,
    max(value_num) FILTER (is_fee AND input_name = 'Transfer Upfront Fee') AS transfer_upfront_fee_pct,
    max(value_num) FILTER (is_fee AND input_name = 'Transfer ITC Insurance') AS transfer_itc_insurance_pct,
    max(value_date) FILTER (is_reserve AND input_name = 'Date of CAPEX Contingency Adder') AS capex_contingency_date,
    max(value_num) FILTER (is_reserve AND input_name = 'CAPEX Contingency Amount') AS capex_contingency_usd,
    max(value_num) FILTER (is_reserve AND input_name = 'Opex Contingency') AS opex_contingency_pct
FROM scoped
WHERE is_fee OR is_reserve
GROUP BY ALL
