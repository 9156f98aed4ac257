SELECT ville_id, date, nom, pays, count(*) AS readings, count(DISTINCT hour_utc)::INT AS hours, max(aqi) AS max_aqi,
       first(aqi ORDER BY votes DESC, aqi DESC) AS usual_aqi,
       avg(co) AS mean_co, avg(no) AS mean_no, avg(no2) AS mean_no2, avg(o3) AS mean_o3, avg(so2) AS mean_so2,
       avg(pm2_5) AS mean_pm2_5, avg(pm10) AS mean_pm10, avg(nh3) AS mean_nh3
FROM (SELECT *, count(aqi) OVER (PARTITION BY ville_id, date, aqi) AS votes FROM ($timed_values))
JOIN dim_ville USING (ville_id)
GROUP BY ALL
