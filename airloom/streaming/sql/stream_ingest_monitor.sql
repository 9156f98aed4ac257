SELECT date_trunc('hour', landed_at) AS window_start, kind, count(*) AS row_count,
       count(*) - count(timestamp_utc) AS untimed, count(*) - count(ville) AS unnamed,
       count(*) FILTER (landed_at > timestamp_utc + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (len([v FOR v IN [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] IF v >= 0]) < 9) AS incomplete,
       min(timestamp_utc) AS oldest_utc, max(timestamp_utc) AS newest_utc
FROM reading_rows
GROUP BY 1, 2
