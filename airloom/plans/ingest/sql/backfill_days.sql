SELECT ville, pays, unnest(range(max(timestamp_utc)::DATE, DATE '2025-01-12', INTERVAL 1 DAY))::DATE AS day
FROM ($usable_readings)
GROUP BY ville, pays
