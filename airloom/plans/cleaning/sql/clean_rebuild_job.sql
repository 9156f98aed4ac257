WITH files AS (FROM raw_files)
SELECT row_number() OVER (ORDER BY timestamp_utc, ville NULLS LAST) AS row_no, * EXCLUDE (path, pos)
FROM ($clean_rows)
