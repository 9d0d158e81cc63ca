-- uses: model_runs, lcoe_facility
SELECT
    project_id, technology, run_id, run_label, run_type, pushed_at,
    lcoe_usd_per_unit, lcoe_denominator_unit, lcoe_numerator_usd, lcoe_denominator
FROM (SELECT DISTINCT ON (project_id) * FROM model_runs ORDER BY pushed_at DESC, run_id DESC)
JOIN lcoe_facility USING (run_id)
