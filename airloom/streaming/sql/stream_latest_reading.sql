SELECT * EXCLUDE (seq, kind, landed_at), seq, count(*) OVER (PARTITION BY ville, pays) AS rows_seen
FROM ($usable_readings)
QUALIFY row_number() OVER (PARTITION BY ville, pays ORDER BY timestamp_utc DESC, seq DESC) = 1
