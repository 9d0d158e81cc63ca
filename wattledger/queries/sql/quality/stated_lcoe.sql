-- The LCOE that each workbook computed for itself.
SELECT run_id, technology, max(lcoe_value) AS workbook_lcoe FROM raw_lcoe_calcs GROUP BY ALL
