WITH scoped AS (
    SELECT *, section = 'Capacities & Performance' AND source_row BETWEEN 24 AND 31 AS in_block
    FROM raw_inputs
)
SELECT
    run_id, technology,
    max(value_num) FILTER (in_block AND input_name = 'Installed Capacity') AS installed_capacity_mw,
    max(value_num) FILTER (in_block AND input_name = 'Capacity at POI') AS capacity_at_poi_mw,
    max(value_num) FILTER (in_block AND input_name = 'Number of Turbines') AS turbine_count,
    max(value_num) FILTER (in_block AND input_name = 'Y1 Generation') AS y1_generation_mwh,
    max(value_num) FILTER (in_block AND input_name = 'Specific Production') AS specific_production,
    max(value_num) FILTER (in_block AND input_name = 'Storage Duration') AS storage_duration_hrs,
    max(value_num) FILTER (in_block AND input_name = 'DTC Reliability') AS dtc_reliability,
    max(value_num) FILTER (in_block AND input_name = 'DTC Carbon-free Energy %') AS dtc_cfe_pct,
    max(value_num) FILTER (input_name = 'Cumulative Deg. at UL') AS cumulative_degradation_at_ul,
    max(value_num) FILTER (input_name = 'First Year BESS Deg.') AS first_year_bess_degradation
FROM scoped
WHERE in_block OR input_name IN ('Cumulative Deg. at UL', 'First Year BESS Deg.')
GROUP BY ALL
