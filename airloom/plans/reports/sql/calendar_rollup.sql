SELECT CASE grouping(pays, annee, mois) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'total' END
           AS level,
       pays, annee, mois, count(*) AS readings, count(DISTINCT ville_id) AS cities,
       count(*) FILTER (aqi = 1) AS aqi_1, count(*) FILTER (aqi = 2) AS aqi_2, count(*) FILTER (aqi = 3) AS aqi_3,
       count(*) FILTER (aqi = 4) AS aqi_4, count(*) FILTER (aqi = 5) AS aqi_5, count(*) - count(aqi) AS aqi_other,
       avg(pm2_5) AS mean_pm2_5
FROM ($timed_values) JOIN dim_ville USING (ville_id)
GROUP BY ROLLUP (pays, annee, mois)
HAVING count(*) > 0
