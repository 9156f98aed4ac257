SELECT row_number() OVER (ORDER BY timestamp_utc, ville NULLS LAST) AS row_no, * EXCLUDE (seq, kind, versions)
FROM ($dedup_keep_last)
