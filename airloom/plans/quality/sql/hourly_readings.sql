SELECT ville, pays, date_trunc('hour', timestamp_utc) AS hour_utc, timestamp_utc, kind,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       count(DISTINCT timestamp_utc) OVER (PARTITION BY ville, pays, hour_utc) AS instants
FROM ($usable_readings)
QUALIFY row_number() OVER (PARTITION BY ville, pays, hour_utc ORDER BY timestamp_utc DESC, seq DESC) = 1
