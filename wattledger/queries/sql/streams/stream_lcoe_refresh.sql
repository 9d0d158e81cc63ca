-- uses: lcoe_facility
SELECT run_id, technology, lcoe_usd_per_unit, lcoe_denominator_unit, lcoe_numerator_usd, lcoe_denominator
FROM lcoe_facility
