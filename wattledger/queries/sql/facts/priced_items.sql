-- uses: operating_months, stg_other_expenses, costed_plants, generation_monthly
-- Every expense item with a unit and a positive rate, priced in the months in which it is in force.
SELECT
    run_id, technology, line_item_num, expense_name, expense_type, calendar_month_end, unit, start_date,
    (1 + ifnull(annual_escalation, 0)) ** age AS growth,
    round(
        CASE
            WHEN unit = '$/Yr' THEN yr1_rate * growth / 12
            WHEN unit = '$/Month' THEN yr1_rate * growth
            WHEN unit = '$/kW-mo' THEN yr1_rate * ifnull(costed_mw, 0) * 1000 * growth
            WHEN unit = '$/MWh' THEN yr1_rate * ifnull(monthly_generation_mwh, 0) * growth
            WHEN unit = '$' AND calendar_month_end = last_day(start_date) THEN yr1_rate
            ELSE 0
        END,
        2
    ) AS amount_usd
FROM operating_months
JOIN stg_other_expenses USING (run_id, technology)
LEFT JOIN costed_plants USING (run_id, technology)
LEFT JOIN generation_monthly USING (run_id, technology, calendar_month_end)
WHERE unit IS NOT NULL AND yr1_rate > 0
    AND (calendar_month_end < start_date OR calendar_month_end > last_day(end_date)) IS NOT TRUE
