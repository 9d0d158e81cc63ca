-- uses: stg_project_timeline, dim_month
SELECT
    run_id, technology, calendar_month_end, month_seq,
    (calendar_month_end < construction_start_date) IS TRUE AS is_development,
    (calendar_month_end >= construction_start_date AND calendar_month_end < substantial_completion_date) IS TRUE
        AS is_construction,
    (calendar_month_end >= substantial_completion_date) IS TRUE AS is_operation,
    if(is_construction, date_diff('month', construction_start_date, calendar_month_end) + 1, NULL)
        AS construction_month_num,
    if(is_operation, date_diff('month', substantial_completion_date, calendar_month_end) + 1, NULL)
        AS operating_month_num,
    (operating_month_num + 11) // 12 AS operating_year_num,
    date_diff('month', substantial_completion_date, end_of_useful_life_date) + 1 AS total_operating_months
FROM stg_project_timeline
JOIN dim_month USING (run_id)
WHERE calendar_month_end BETWEEN dev_start_date AND end_of_useful_life_date
