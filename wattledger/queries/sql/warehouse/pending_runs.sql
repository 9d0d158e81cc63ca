SELECT
    run_id,
    min(pushed_at) AS first_pushed_at,
    EXISTS (FROM run_log WHERE run_log.run_id = raw_inputs.run_id AND event = 'RUN_START') AS was_started
FROM raw_inputs
ANTI JOIN (FROM run_log WHERE event = 'RUN_DONE') USING (run_id)
GROUP BY run_id
