-- uses: model_runs, project_inputs, capex_components, opex_all_rates, generation_profile, tax_basis, operating_lcs
WITH stored AS (
    SELECT run_id, technology, 'project_inputs' AS table_name FROM model_runs LEFT JOIN project_inputs USING (run_id)
    UNION ALL SELECT run_id, technology, 'capex_components' FROM model_runs LEFT JOIN capex_components USING (run_id)
    UNION ALL SELECT run_id, technology, 'opex_all_rates' FROM model_runs LEFT JOIN opex_all_rates USING (run_id)
    UNION ALL SELECT run_id, technology, 'tax_basis' FROM model_runs LEFT JOIN tax_basis USING (run_id)
    UNION ALL SELECT run_id, technology, 'operating_lcs' FROM model_runs LEFT JOIN operating_lcs USING (run_id)
    UNION ALL
    SELECT run_id, technology, 'generation_profile' FROM model_runs LEFT JOIN generation_profile USING (run_id)
)
SELECT run_id, table_name, count(technology) AS row_count, count(DISTINCT technology) AS technology_count
FROM stored
GROUP BY ALL
