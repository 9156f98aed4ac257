SELECT fact_id, ville_id, timestamp_utc, avg(pm2_5) OVER day AS pm2_5_24h, count(pm2_5) OVER day AS pm2_5_count,
       avg(o3) OVER shift AS o3_8h, count(o3) OVER shift AS o3_count
FROM ($timed_values)
WINDOW day AS (PARTITION BY ville_id ORDER BY epoch_us(timestamp_utc) RANGE 86399999999 PRECEDING),
       shift AS (PARTITION BY ville_id ORDER BY epoch_us(timestamp_utc) RANGE 28799999999 PRECEDING)
