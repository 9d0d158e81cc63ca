-- uses: model_runs
-- Compares every two runs of a project row by row, then follows the links.
WITH RECURSIVE sheet_rows AS (
    SELECT
        project_id, run_id, source_row,
        list_sort(list(DISTINCT to_json([technology, input_name, value_raw])::VARCHAR))::VARCHAR AS content
    FROM raw_inputs
    GROUP BY ALL
),
sizes AS (
    SELECT project_id, run_id, count(*) AS size FROM sheet_rows GROUP BY ALL
),
overlaps_between AS (
    SELECT a.run_id AS one, b.run_id AS other, count(*) AS shared, count(*) FILTER (a.content = b.content) AS equal
    FROM sheet_rows AS a
    JOIN sheet_rows AS b USING (project_id, source_row)
    GROUP BY ALL
),
links AS (
    SELECT a.run_id AS one, b.run_id AS other
    FROM sizes AS a
    JOIN sizes AS b USING (project_id)
    LEFT JOIN overlaps_between AS o ON o.one = a.run_id AND o.other = b.run_id
    WHERE a.size + b.size - ifnull(shared + equal, 0) <= 1
),
reachable AS (
    SELECT one, other FROM links
    UNION
    SELECT reachable.one, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT run_id, project_id, min(other) AS family_id, count(*) AS family_size
FROM model_runs
JOIN reachable ON one = run_id
GROUP BY ALL
