WITH spans AS (
    SELECT *, lead(mean) OVER city AS next_mean, date_diff('hour', hour_utc, lead(hour_utc) OVER city) AS span
    FROM ($hourly_particles)
    WINDOW city AS (PARTITION BY ville_id ORDER BY hour_utc)
)
SELECT ville_id, hour_utc, mean AS pm2_5, readings FROM spans
UNION ALL
SELECT ville_id, hour_utc + to_hours(step), mean + (next_mean - mean) * step / span, 0
FROM spans, range(1, 7) steps(step)
WHERE step < span AND span <= 7
