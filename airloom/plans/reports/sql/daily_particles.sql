SELECT ville_id, date, avg(pm2_5) AS mean FROM ($timed_values) WHERE pm2_5 IS NOT NULL GROUP BY ALL
