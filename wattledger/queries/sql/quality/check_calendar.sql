-- uses: model_runs, dim_year, dim_month
WITH years AS (
    SELECT
        run_id, count(calendar_year) AS total_years, min(calendar_year) AS first_year, max(calendar_year) AS last_year,
        built_from_start_date AS driven_by_start, built_from_end_date AS driven_by_end
    FROM model_runs
    LEFT JOIN dim_year USING (run_id)
    GROUP BY ALL
)
SELECT
    run_id, total_years, first_year, last_year,
    count(calendar_month_end) AS total_months,
    min(calendar_month_end) AS first_month,
    max(calendar_month_end) AS last_month,
    driven_by_start, driven_by_end
FROM years
LEFT JOIN dim_month USING (run_id)
GROUP BY ALL
