-- uses: run_audit, model_runs, dim_year, dim_month
WITH newest AS (
    SELECT last(run_label ORDER BY pushed_at, run_id) FROM model_runs
),
observations (table_name, check_name, observed) AS (
    SELECT table_name, 'row count', sum(row_count)::BIGINT FROM run_audit GROUP BY ALL
    UNION ALL SELECT 'run_audit', 'row count', count(*) FROM run_audit
    UNION ALL SELECT 'dim_year', 'row count', count(*) FROM dim_year
    UNION ALL SELECT 'dim_month', 'row count', count(*) FROM dim_month
    UNION ALL SELECT 'macrs_schedule', 'row count', count(*) FROM macrs_schedule
    UNION ALL SELECT 'raw_inputs', 'row count', count(*) FROM raw_inputs
    UNION ALL SELECT 'raw_capex', 'row count', count(*) FROM raw_capex
    UNION ALL SELECT 'raw_opex', 'row count', count(*) FROM raw_opex
    UNION ALL SELECT 'raw_lcoe_calcs', 'row count', count(*) FROM raw_lcoe_calcs
    UNION ALL SELECT unnest(['raw_pro_forma', 'raw_sign_off']), 'exists', NULL
    UNION ALL
    SELECT table_name, 'null run_id', count(*) FILTER (run_id IS NULL) FROM run_audit WHERE layer = 'stg' GROUP BY ALL
    UNION ALL
    SELECT table_name, 'run_id present', sum(if((FROM newest) IN (run_id, run_label), row_count, 0))::BIGINT
    FROM run_audit
    WHERE layer = 'fct'
    GROUP BY ALL
),
judged AS (
    SELECT *, if(check_name = 'null run_id', observed = 0, observed > 0) IS TRUE AS passed FROM observations
)
SELECT
    *,
    count(*) FILTER (passed) OVER () AS passed_checks,
    count(*) FILTER (NOT passed) OVER () AS failed_checks,
    if(failed_checks = 0, 'HEALTHY', 'NEEDS ATTENTION') AS status
FROM judged
