-- uses: priced_items
SELECT * EXCLUDE (start_date, growth) FROM priced_items WHERE start_date IS NOT NULL
