WITH marked AS (
    SELECT *, (pm2_5 = lag(pm2_5) OVER city AND timestamp_utc <= lag(timestamp_utc) OVER city + INTERVAL 3 HOUR)
                  IS NOT TRUE AS opens
    FROM ($timed_values)
    WHERE pm2_5 IS NOT NULL
    WINDOW city AS (PARTITION BY ville_id ORDER BY timestamp_utc, fact_id)
)
SELECT ville_id, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc, count(*) AS readings, pm2_5
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ville_id ORDER BY timestamp_utc, fact_id) AS run FROM marked)
GROUP BY ville_id, run, pm2_5
HAVING last_utc >= first_utc + INTERVAL 5 HOUR
