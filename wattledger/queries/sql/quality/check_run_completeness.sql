-- uses: distinct_records
WITH projects AS (
    SELECT run_id, project_id
    FROM distinct_records
    GROUP BY run_id, project_id
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sum(copies) DESC, project_id) = 1
)
SELECT
    run_id,
    projects.project_id,
    count(*) FILTER (table_name = 'raw_inputs') AS inputs_rows,
    count(*) FILTER (table_name = 'raw_capex') AS capex_rows,
    count(*) FILTER (table_name = 'raw_opex') AS opex_rows,
    count(*) FILTER (table_name = 'raw_lcoe_calcs') AS calcs_rows,
    sum(copies - 1)::BIGINT AS repeated_rows,
    least(inputs_rows, capex_rows, opex_rows) > 0 AS is_complete
FROM distinct_records
JOIN projects USING (run_id)
GROUP BY run_id, projects.project_id
