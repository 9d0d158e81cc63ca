-- uses: dim_year
SELECT dim_year.run_id, calendar_year, year_seq, count(stated.year) AS lcoe_rows
FROM dim_year
LEFT JOIN raw_lcoe_calcs AS stated ON stated.run_id = dim_year.run_id AND stated.year = calendar_year
WHERE year_seq <= 10
GROUP BY ALL
