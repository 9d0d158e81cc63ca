-- uses: coded_spend
SELECT
    run_id, technology, forecast_date AS calendar_month_end,
    sum(monthly_spend_usd) AS monthly_capex_usd, count(*) AS component_count
FROM coded_spend
WHERE cost_classification = 'capex'
GROUP BY ALL
