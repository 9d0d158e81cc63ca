-- The rows of the three multi-row sections, each with the number of the item that it belongs to.
WITH scoped AS (
    SELECT DISTINCT
        run_id, technology, section, source_row, line_item_num, input_name, value_raw, value_num, value_date,
        CASE section
            WHEN 'Other Expenses' THEN input_name IN ('Useful Life Expense', 'Fixed-term Expense', 'Expense')
            WHEN 'DTC-Specific OPEX' THEN input_name = 'Expense'
            ELSE starts_with(input_name, 'Operating LC')
        END AS is_header
    FROM raw_inputs
    WHERE section = 'Other Expenses'
        OR (section = 'DTC-Specific OPEX' AND technology = 'DTC')
        OR (section = 'OPEX' AND source_row BETWEEN 184 AND 214)
)
SELECT scoped.* REPLACE (numbered.line_item_num AS line_item_num)
FROM scoped
ASOF JOIN (SELECT * FROM scoped WHERE line_item_num IS NOT NULL) AS numbered
    ON scoped.run_id = numbered.run_id AND scoped.technology = numbered.technology
    AND scoped.section = numbered.section AND scoped.source_row >= numbered.source_row
