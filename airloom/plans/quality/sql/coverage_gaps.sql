SELECT ville_id, hour_utc + INTERVAL 1 HOUR AS gap_start,
       lead(hour_utc) OVER (PARTITION BY ville_id ORDER BY hour_utc) AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours
FROM (SELECT DISTINCT ville_id, hour_utc FROM ($timed_values))
QUALIFY missing_hours > 0
