SELECT * EXCLUDE (seq, kind, landed_at), seq, kind, count(*) OVER (PARTITION BY ville, timestamp_utc) AS versions
FROM reading_rows
WHERE timestamp_utc IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY ville, timestamp_utc)
