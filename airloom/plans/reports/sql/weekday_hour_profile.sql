SELECT pays, jour_semaine, heure, sum(facts)::BIGINT AS readings, count(*) AS cities,
       avg(no2) AS mean_no2, avg(o3) AS mean_o3, avg(pm2_5) AS mean_pm2_5
FROM (SELECT ville_id, pays, jour_semaine, heure, count(*) AS facts, avg(no2) AS no2, avg(o3) AS o3, avg(pm2_5) AS pm2_5
      FROM ($timed_values) JOIN dim_ville USING (ville_id)
      GROUP BY ALL)
GROUP BY ALL
