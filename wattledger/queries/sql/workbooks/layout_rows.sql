-- What the layout says about each row of each tab.
SELECT
    tab, source_row,
    bool_or(range_kind = 'skip') AS is_skipped,
    max(range_name) FILTER (range_kind = 'section') AS row_section,
    max(range_name) FILTER (range_kind = 'technology') AS row_technology,
    max(first_row) FILTER (range_kind = 'technology') AS technology_first_row,
    max(range_name) FILTER (range_kind = 'metric') AS metric,
    max(range_name) FILTER (range_kind = 'category') AS category,
    max(range_name) FILTER (range_kind = 'block') AS block,
    max(first_row) FILTER (range_kind = 'block') AS header_row
FROM (SELECT *, unnest(generate_series(first_row, last_row)) AS source_row FROM sheet_layout)
GROUP BY ALL
