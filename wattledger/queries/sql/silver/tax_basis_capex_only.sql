-- uses: tax_bases
SELECT * EXCLUDE (with_fees) FROM tax_bases WHERE NOT with_fees
