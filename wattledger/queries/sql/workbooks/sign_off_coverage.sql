-- uses: push_sign_off
SELECT
    workbook_id, section_group, department,
    count(*) AS input_count,
    count(*) FILTER (regexp_full_match(lower(sign_off), '[\s\pZ]*yes[\s\pZ]*')) AS signed_count,
    count(*) FILTER (regexp_full_match(ifnull(sign_off, ''), '[\s\pZ]*')) AS unanswered_count,
    signed_count / input_count AS signed_share
FROM push_sign_off
GROUP BY workbook_id, section_group, department
