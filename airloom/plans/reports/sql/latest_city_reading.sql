WITH latest AS (
    SELECT ville_id, timestamp_utc, aqi, pm2_5,
           lag(aqi) OVER (PARTITION BY ville_id ORDER BY timestamp_utc, fact_id) AS previous_aqi,
           (epoch_us(max(timestamp_utc) OVER ()) - epoch_us(timestamp_utc)) // 1000000 AS age_s
    FROM fact_aqi JOIN dim_temps USING (temps_id)
    QUALIFY row_number() OVER (PARTITION BY ville_id ORDER BY timestamp_utc DESC, fact_id DESC) = 1
)
SELECT ville_id, nom, pays, timestamp_utc, aqi, pm2_5, previous_aqi, age_s, (age_s > 10800) IS NOT FALSE AS silent
FROM dim_ville LEFT JOIN latest USING (ville_id)
