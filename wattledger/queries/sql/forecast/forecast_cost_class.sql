-- uses: coded_spend
SELECT
    run_id, technology, acct_code, cost_classification,
    sum(monthly_spend_usd) AS total_spend_usd, count(*) AS source_line_count
FROM coded_spend
GROUP BY ALL
