-- uses: timeline_monthly
SELECT
    run_id, technology, calendar_month_end, operating_month_num, operating_year_num, total_operating_months,
    operating_year_num - 1 AS age
FROM timeline_monthly
WHERE is_operation
