WITH poor AS (FROM ($timed_values) QUALIFY max(aqi) OVER (PARTITION BY ville_id, hour_utc) >= 4),
runs AS (SELECT *, hour_utc - to_hours(dense_rank() OVER (PARTITION BY ville_id ORDER BY hour_utc)) AS run FROM poor)
SELECT ville_id, min(hour_utc) AS start_utc, max(hour_utc) + INTERVAL 1 HOUR AS end_utc,
       count(DISTINCT hour_utc)::INT AS hours, max(aqi) AS peak_aqi, max(pm2_5) AS peak_pm2_5,
       first(timestamp_utc ORDER BY pm2_5 DESC, timestamp_utc) FILTER (pm2_5 IS NOT NULL) AS peak_utc
FROM runs
GROUP BY ville_id, run
HAVING hours >= 3
