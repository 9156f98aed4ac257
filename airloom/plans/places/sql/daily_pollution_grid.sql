SELECT date, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, count(*) AS cities,
       avg(mean) AS mean_pm2_5, max(mean) AS max_pm2_5
FROM ($daily_particles) JOIN ($located_cities) USING (ville_id)
GROUP BY ALL
