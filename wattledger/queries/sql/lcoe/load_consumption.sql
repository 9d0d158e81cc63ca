SELECT run_id, max(lifetime_total) AS consumed_mwh
FROM raw_lcoe_calcs
WHERE technology = 'Facility' AND metric = 'DTC_Consumption'
GROUP BY ALL
