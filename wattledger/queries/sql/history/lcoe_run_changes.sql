-- uses: run_successions, lcoe_facility
WITH compared AS (
    SELECT
        later.run_id, later.technology, project_id, previous_run_id,
        later.lcoe_usd_per_unit AS lcoe,
        earlier.lcoe_usd_per_unit AS previous_lcoe,
        [
            abs(later.total_capex_usd - earlier.total_capex_usd),
            abs(later.total_opex_usd - earlier.total_opex_usd),
            abs(later.total_itc_usd - earlier.total_itc_usd),
            abs(later.total_dep_shield_usd - earlier.total_dep_shield_usd)
        ] AS moves
    FROM run_successions
    JOIN lcoe_facility AS later USING (run_id)
    LEFT JOIN lcoe_facility AS earlier ON earlier.run_id = previous_run_id AND earlier.technology = later.technology
)
SELECT
    * EXCLUDE (moves),
    lcoe / nullif(previous_lcoe, 0) AS lcoe_ratio,
    CASE list_max(moves) < 500
        WHEN true THEN 'none'
        WHEN false THEN ['capex', 'opex', 'itc', 'dep_shield'][list_position(moves, list_max(moves))]
    END AS main_driver
FROM compared
