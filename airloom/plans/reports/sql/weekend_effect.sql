SELECT ville_id, pollutant,
       count(value) FILTER (NOT est_weekend) AS weekday_count, count(value) FILTER (est_weekend) AS weekend_count,
       avg(value) FILTER (NOT est_weekend) AS weekday_mean, avg(value) FILTER (est_weekend) AS weekend_mean,
       weekend_mean / nullif(weekday_mean, 0) AS ratio
FROM ($pollutant_values)
GROUP BY ville_id, pollutant
