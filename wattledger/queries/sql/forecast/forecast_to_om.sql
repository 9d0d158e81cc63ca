-- uses: forecast_long
SELECT run_id, technology, forecast_date AS calendar_month_end, sum(monthly_spend_usd) AS om_monthly_usd_from_forecast
FROM forecast_long
WHERE cat = 'OPR' OR starts_with(acct_code, '14.')
GROUP BY ALL
