-- uses: stg_operating_lcs, stg_project_timeline
SELECT
    stg_operating_lcs.* EXCLUDE (escalation),
    date_diff('month', start_period, end_period) + 1 AS lc_duration_months,
    if(lc_rate > 0, round(lc_amount_usd * lc_rate, 2), lc_amount_usd) AS annual_lc_cost_usd,
    date_diff('month', substantial_completion_date, start_period) AS months_after_sc_start
FROM stg_operating_lcs
LEFT JOIN stg_project_timeline USING (run_id, technology)
WHERE lc_amount_usd > 0
