-- uses: model_runs, pending_runs, timeline_monthly, lcoe_facility
SELECT
    run_id,
    pushed_at AS first_pushed_at,
    CASE was_started WHEN true THEN 'restarted' WHEN false THEN 'processed' ELSE 'skipped' END AS status,
    if(status = 'skipped', NULL, ifnull(months, 0)) AS timeline_rows,
    if(status = 'skipped', NULL, lcoe_usd_per_unit) AS facility_lcoe
FROM model_runs
LEFT JOIN pending_runs USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS months FROM timeline_monthly GROUP BY ALL) USING (run_id)
LEFT JOIN (FROM lcoe_facility WHERE technology = 'Facility') USING (run_id)
