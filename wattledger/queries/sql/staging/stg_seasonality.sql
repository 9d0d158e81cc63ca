SELECT DISTINCT
    run_id, technology, source_row, try_cast(input_name AS BIGINT) AS month_number, value_num AS seasonality_factor
FROM raw_inputs
WHERE section = 'Capacities & Performance' AND source_row BETWEEN 34 AND 45 AND value_num IS NOT NULL
    AND technology IN ('Solar', 'Wind', 'Gas')
    AND regexp_full_match(input_name, '\d+') AND month_number BETWEEN 1 AND 12
