WITH limits(pollutant, daily_limit) AS (VALUES ('pm2_5', 15), ('pm10', 45), ('no2', 25), ('so2', 40)),
hours AS (SELECT ville_id, annee, date, hour_utc, pollutant, avg(value) AS mean FROM ($pollutant_values) GROUP BY ALL),
days AS (SELECT ville_id, annee, date, pollutant, avg(mean) AS daily FROM hours GROUP BY ALL HAVING count(mean) >= 18)
SELECT ville_id, annee, pollutant, count(*)::INT AS valid_days,
       count(*) FILTER (round(daily, 6) > daily_limit)::INT AS exceeded_days, max(daily) AS worst_mean
FROM days JOIN limits USING (pollutant)
GROUP BY ALL
