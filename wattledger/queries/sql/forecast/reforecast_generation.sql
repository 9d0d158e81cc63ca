-- uses: forecast_pairs, generation_monthly
SELECT forecast_run_id, technology, calendar_month_end, lcoe_run_id, operating_year_num, monthly_generation_mwh
FROM forecast_pairs
JOIN generation_monthly USING (run_id)
