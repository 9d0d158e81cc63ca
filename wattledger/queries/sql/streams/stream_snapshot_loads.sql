-- uses: load_snapshots
SELECT file_path, good_records, bad_records, bad_records > 100 AS over_limit FROM load_snapshots
