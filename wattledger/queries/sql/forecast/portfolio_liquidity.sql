-- uses: forecast_long
WITH newest AS (
    SELECT last(run_id ORDER BY pushed_at, run_id) AS run_id
    FROM raw_forecast
    WHERE run_type = 'current_forecast'
    GROUP BY project_id
)
SELECT
    technology,
    last_day(date_trunc('quarter', forecast_date) + INTERVAL 2 MONTH) AS quarter_end,
    sum(monthly_spend_usd) AS spend_usd,
    sum(spend_usd) OVER (PARTITION BY technology ORDER BY quarter_end) AS cumulative_spend_usd,
    count(DISTINCT project_id) AS project_count
FROM forecast_long
SEMI JOIN newest USING (run_id)
GROUP BY technology, quarter_end
