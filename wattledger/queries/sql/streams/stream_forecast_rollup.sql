-- uses: coded_spend
SELECT
    run_id, technology, forecast_date, category AS major_category,
    sum(monthly_spend_usd) AS monthly_spend_usd, count(*) AS source_line_count
FROM coded_spend
GROUP BY ALL
