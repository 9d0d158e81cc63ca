-- uses: forecast_long
-- Forecast spend with everything that the chart of accounts says about its code.
WITH chart (acct_prefix, bucket, milestone, category) AS (
    VALUES
        (1, 'Land & Title', 'Soft Costs & Development', 'Development'),
        (2, 'Legal', 'Soft Costs & Development', 'Development'),
        (3, 'Permitting & Environmental', 'Soft Costs & Development', 'Development'),
        (4, 'Interconnection', 'Soft Costs & Development', 'Development'),
        (5, 'Deposits & Marketing', 'Soft Costs & Development', 'Soft Costs - Finance'),
        (6, 'Finance & Credit', 'Soft Costs & Development', 'Soft Costs - Finance'),
        (7, 'EPC - Other', 'Construction Progress', 'Construction'),
        (9, 'DSA & G&A', 'Soft Costs & Development', 'Development'),
        (10, 'Engineering', 'Engineering & Design', 'Engineering'),
        (11, 'Equipment', 'Equipment Procurement', 'Equipment & Procurement'),
        (13, 'Construction', 'Construction Progress', 'Construction'),
        (14, 'Operations', 'Pre-COD Operational Opex', 'Pre-COD Opex'),
        (15, 'Solar EPC', 'Equipment Procurement', 'Equipment & Procurement'),
        (16, 'BESS EPC', 'Equipment Procurement', 'Equipment & Procurement'),
        (18, 'Wind EPC', 'Equipment Procurement', 'Equipment & Procurement'),
        (22, 'Gas EPC', 'Equipment Procurement', 'Equipment & Procurement')
),
lines AS (
    SELECT *, try_cast(regexp_extract(acct_code, '^(\d+)\.', 1) AS BIGINT) AS acct_prefix FROM forecast_long
)
SELECT
    lines.*,
    ifnull(bucket, 'UNCLASSIFIED') AS bucket,
    ifnull(milestone, 'UNCLASSIFIED_MILESTONE') AS milestone,
    ifnull(category, 'UNCLASSIFIED') AS category,
    CASE
        WHEN acct_prefix = 6 OR regexp_extract(acct_code, '^\d+\.\d*') IN ('9.99', '13.20', '14.00', '22.80')
            THEN 'ambiguous'
        WHEN acct_prefix = 14 THEN 'opex'
        ELSE 'capex'
    END AS cost_classification
FROM lines
LEFT JOIN chart USING (acct_prefix)
