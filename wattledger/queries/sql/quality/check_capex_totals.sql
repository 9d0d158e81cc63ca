-- uses: capex_sheet_rows, capex_monthly
WITH stated AS (
    SELECT run_id, technology, max(total_usd) FILTER (row_type = 'total') AS sheet_total_usd
    FROM capex_sheet_rows
    WHERE technology IS NOT NULL
    GROUP BY ALL
)
SELECT
    run_id, technology, sheet_total_usd,
    round(ifnull(sum(monthly_capex_usd), 0), 2) AS monthly_total_usd,
    min(calendar_month_end) AS first_month,
    max(calendar_month_end) AS last_month,
    CASE abs(monthly_total_usd - sheet_total_usd) <= 0.001 * abs(sheet_total_usd)
        WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'no_total'
    END AS status
FROM stated
LEFT JOIN capex_monthly USING (run_id, technology)
GROUP BY run_id, technology, sheet_total_usd
