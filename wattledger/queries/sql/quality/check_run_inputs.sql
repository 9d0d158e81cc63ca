-- uses: stg_model_controls, stg_project_timeline, stg_capacity, stg_other_expenses
WITH checked AS (
    SELECT DISTINCT run_id, technology
    FROM raw_inputs
    JOIN stg_model_controls USING (run_id)
    WHERE CASE technology
        WHEN 'Solar' THEN solar_tech_switch
        WHEN 'Wind' THEN wind_tech_switch
        WHEN 'Gas' THEN gas_tech_switch
        WHEN 'BESS' THEN bess_tech_switch
        WHEN 'DTC' THEN dtc_tech_switch
    END IS DISTINCT FROM 0
),
milestones AS (
    SELECT run_id, technology, subject, day, max(day) OVER (PARTITION BY run_id, technology ORDER BY place) AS latest
    FROM (
        SELECT
            run_id, technology, unnest([1, 2, 3, 4]) AS place,
            unnest([
                'dev_start_date', 'construction_start_date', 'substantial_completion_date', 'end_of_useful_life_date'
            ]) AS subject,
            unnest([dev_start_date, construction_start_date, substantial_completion_date, end_of_useful_life_date])
                AS day
        FROM checked
        LEFT JOIN stg_project_timeline USING (run_id, technology)
    )
),
divisors AS (
    SELECT
        run_id, technology,
        unnest(['useful_life_years', 'installed_capacity_mw', 'y1_generation_mwh']) AS subject,
        unnest([useful_life_years, installed_capacity_mw, y1_generation_mwh]) AS amount
    FROM checked
    LEFT JOIN stg_project_timeline USING (run_id, technology)
    LEFT JOIN stg_capacity USING (run_id, technology)
),
cells AS (
    SELECT DISTINCT run_id, technology, source_row, input_name, is_kill, value_raw, value_num, value_date
    FROM raw_inputs
),
faults AS (
    SELECT run_id, technology, 'missing_date' AS rule, subject FROM milestones WHERE day IS NULL
    UNION ALL
    SELECT run_id, technology, 'disordered_date', subject FROM milestones WHERE day < latest
    UNION ALL
    SELECT run_id, technology, 'not_positive', subject
    FROM divisors
    WHERE coalesce(amount, 0) <= 0 AND (subject <> 'y1_generation_mwh' OR technology IN ('Solar', 'Wind', 'Gas'))
    UNION ALL
    SELECT run_id, technology, 'unpriced_expense', expense_name
    FROM stg_other_expenses
    WHERE yr1_rate < 0 OR (yr1_rate > 0 AND coalesce(unit, '') NOT IN ('$/Yr', '$/Month', '$', '$/kW-mo', '$/MWh'))
    UNION ALL
    SELECT run_id, technology, 'killed_value', input_name
    FROM cells
    WHERE is_kill AND (value_num IS NOT NULL OR value_date IS NOT NULL)
    UNION ALL
    SELECT run_id, technology, 'misread_number', input_name
    FROM cells
    WHERE value_num IS NOT NULL AND NOT regexp_full_match(value_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT run_id, technology, rule, subject, count(*) AS occurrences
FROM faults
SEMI JOIN checked USING (run_id, technology)
GROUP BY ALL
