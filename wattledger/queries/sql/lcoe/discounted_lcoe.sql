-- uses: monthly_ledger, stg_model_controls, costed_plants
WITH weighted AS (
    SELECT *, if(discount_rate > -1, discount_rate, 0) AS rate, (1 + rate) ** (-months_from_start / 12) AS weight
    FROM monthly_ledger
    JOIN stg_model_controls USING (run_id)
    LEFT JOIN costed_plants USING (run_id, technology)
)
SELECT
    run_id, technology, rate AS discount_rate,
    fsum(net_cost * weight) AS pv_cost_usd,
    if(technology IN ('Solar', 'Wind'), fsum(mwh * weight), costed_mw * 1000 * fsum(if(operates, weight, 0)))
        AS pv_denominator,
    pv_cost_usd / nullif(pv_denominator, 0) AS discounted_lcoe
FROM weighted
GROUP BY run_id, technology, rate, costed_mw
