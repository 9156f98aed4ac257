SELECT nom, pays, timestamp_utc::DATE AS date, count(*) AS facts, max(aqi) FILTER (aqi BETWEEN 1 AND 5) AS max_aqi,
       avg(pm2_5) FILTER (pm2_5 >= 0 AND isfinite(pm2_5)) AS mean_pm2_5, bool_or(action <> 'kept') AS refreshed
FROM ($fact_upsert)
GROUP BY ALL
