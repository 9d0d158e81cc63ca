-- uses: model_runs, lcoe_facility
SELECT
    project_id, technology,
    max(lcoe_usd_per_unit) FILTER (run_type = 'budget') AS budget_lcoe,
    max(lcoe_usd_per_unit) FILTER (run_type = 'current_forecast') AS current_lcoe,
    max(lcoe_usd_per_unit) FILTER (run_type = 'proposed_forecast') AS proposed_lcoe,
    current_lcoe / nullif(budget_lcoe, 0) AS current_to_budget,
    proposed_lcoe / nullif(current_lcoe, 0) AS proposed_to_current
FROM (SELECT DISTINCT ON (project_id, run_type) * FROM model_runs ORDER BY pushed_at DESC, run_id DESC)
JOIN lcoe_facility USING (run_id)
WHERE run_type IN ('budget', 'current_forecast', 'proposed_forecast')
GROUP BY project_id, technology
