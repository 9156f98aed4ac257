SELECT ville_id, temps_id, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM ($incoming_readings) r
JOIN dim_temps USING (timestamp_utc)
JOIN dim_ville d ON r.ville = d.nom AND r.pays IS NOT DISTINCT FROM d.pays
