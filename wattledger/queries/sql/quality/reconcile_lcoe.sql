-- uses: lcoe_facility, stated_lcoe
SELECT
    run_id, technology, lcoe_usd_per_unit AS computed_lcoe, workbook_lcoe,
    computed_lcoe / nullif(workbook_lcoe, 0) AS lcoe_ratio,
    CASE round(abs(computed_lcoe - workbook_lcoe), 6) < 0.01
        WHEN true THEN 'match' WHEN false THEN 'mismatch' ELSE 'unknown'
    END AS status
FROM lcoe_facility
FULL JOIN stated_lcoe USING (run_id, technology)
