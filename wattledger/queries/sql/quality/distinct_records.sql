-- Each distinct row of the four raw tables, with the number of times it was loaded.
SELECT 'raw_inputs' AS table_name, run_id, project_id, section AS class_name, source_row, is_kill, copies
FROM (SELECT *, count(*) AS copies FROM raw_inputs GROUP BY ALL)
UNION ALL
SELECT 'raw_capex', run_id, project_id, row_type, source_row, false, copies
FROM (SELECT *, count(*) AS copies FROM raw_capex GROUP BY ALL)
UNION ALL
SELECT 'raw_opex', run_id, project_id, row_type, source_row, false, copies
FROM (SELECT *, count(*) AS copies FROM raw_opex GROUP BY ALL)
UNION ALL
SELECT 'raw_lcoe_calcs', run_id, project_id, technology, source_row, false, copies
FROM (SELECT *, count(*) AS copies FROM raw_lcoe_calcs GROUP BY ALL)
