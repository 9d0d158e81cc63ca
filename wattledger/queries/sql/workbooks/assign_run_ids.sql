WITH labelled AS (
    SELECT
        *,
        ifnull(
            regexp_replace(
                regexp_replace(nullif(label, ''), '[\x{10000}-\x{10FFFF}]', '__', 'g'), '[^A-Za-z0-9_-]', '_', 'g'
            ),
            'unlabeled'
        ) AS run_label,
        make_timestamp(epoch_us(pushed_at)) AS utc,
        strftime(utc, '%Y%m%d-%H%M%S') AS stamp
    FROM pushes
)
SELECT
    workbook_id,
    format('run-{}-{}-{}', stamp, run_label[:20], sha256(stamp || run_label)[:8]) AS run_id,
    run_label,
    nullif(notes, '') AS run_notes,
    ifnull(nullif(pushed_by, ''), 'unknown') AS pushed_by,
    utc::DATE AS snapshot_date
FROM labelled
