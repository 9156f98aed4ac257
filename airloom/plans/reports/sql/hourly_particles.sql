SELECT ville_id, hour_utc, avg(pm2_5) AS mean, count(*) AS readings
FROM ($timed_values) WHERE pm2_5 IS NOT NULL GROUP BY ALL
