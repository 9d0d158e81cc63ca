-- uses: priced_items
SELECT * EXCLUDE (start_date, growth)
FROM priced_items
WHERE technology <> 'Gas' OR expense_name NOT IN ('Fixed O&M', 'Variable O&M')
