-- uses: operating_months, stg_operating_lcs
WITH charges AS (
    SELECT
        run_id, technology, calendar_month_end,
        if(
            lc_amount_usd > 0 AND calendar_month_end BETWEEN start_period AND end_period,
            round(lc_amount_usd / 12 * (1 + ifnull(escalation, 0)) ** age, 2),
            0
        ) AS usd
    FROM operating_months
    LEFT JOIN stg_operating_lcs USING (run_id, technology)
)
SELECT run_id, technology, calendar_month_end, round(sum(usd), 2) AS lcs_monthly_usd FROM charges GROUP BY ALL
