-- uses: coded_spend
WITH successions AS (
    SELECT *, lag(run_id) OVER (PARTITION BY project_id ORDER BY pushed_at, run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id, project_id, pushed_at FROM raw_forecast)
    QUALIFY previous_run_id IS NOT NULL
),
totals AS (
    SELECT
        run_id AS of_run, technology, category AS major_category,
        sum(monthly_spend_usd) AS usd, max(forecast_date) AS ends
    FROM coded_spend
    GROUP BY ALL
)
SELECT
    run_id, technology, major_category, project_id, previous_run_id,
    ifnull(later.usd, 0) AS spend_usd,
    ifnull(earlier.usd, 0) AS previous_spend_usd,
    later.ends AS last_month,
    earlier.ends AS previous_last_month,
    date_diff('month', earlier.ends, later.ends) AS slip_months
FROM (FROM successions JOIN totals ON of_run = run_id) AS later
FULL JOIN (FROM successions JOIN totals ON of_run = previous_run_id) AS earlier
    USING (run_id, technology, major_category, project_id, previous_run_id)
