-- uses: capex_components
-- The capacity and capex total of the plants that list at least one unit cost.
SELECT DISTINCT run_id, technology, installed_capacity_mw AS costed_mw, total_capex_usd AS sheet_capex_usd
FROM capex_components
