WITH files AS (FROM raw_files)
SELECT path, status, count(*) FILTER (timed AND status = 'accepted')::INT AS readings
FROM ($file_entries)
GROUP BY ALL
