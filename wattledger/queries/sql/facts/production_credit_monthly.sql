-- uses: generation_monthly, stg_model_controls, stg_tax_attributes
WITH earned AS (
    SELECT
        *,
        ifnull(
            ptc_base_rate * (1 + ifnull(ptc_cpi, 0)) ** ifnull(year(calendar_month_end) - ptc_index_year, 0),
            ptc_per_mwh
        ) AS rate,
        monthly_generation_mwh * ifnull(ptc_eligibility, 1) * rate AS gross,
        if(itc_ptc_transferred = 1, coalesce(ptc_transfer_price, itc_ptc_transfer_price, 1), 1) AS price
    FROM generation_monthly
    JOIN stg_model_controls USING (run_id)
    LEFT JOIN stg_tax_attributes USING (run_id, technology)
    WHERE ifnull(calendar_month_end <= last_day(ptc_end_date), operating_month_num <= 120) AND 1 = CASE technology
        WHEN 'Solar' THEN solar_itc_ptc_switch
        WHEN 'Wind' THEN wind_itc_ptc_switch
        ELSE gas_itc_ptc_switch
    END
)
SELECT
    run_id, technology, calendar_month_end, operating_year_num, monthly_generation_mwh,
    rate AS ptc_rate_usd_per_mwh,
    round(ifnull(gross, 0), 2) AS gross_ptc_usd,
    0 - round(ifnull(gross, 0) * price, 2) AS ptc_benefit_usd,
    gross IS NULL AS has_missing_inputs
FROM earned
