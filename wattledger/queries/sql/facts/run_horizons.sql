-- uses: stg_project_timeline
SELECT run_id, min(dev_start_date) AS run_start, max(end_of_useful_life_date) AS run_end
FROM stg_project_timeline
GROUP BY ALL
