WITH daily AS ($daily_particles)
SELECT a AS ville_id, around.date, count(*) AS neighbours,
       sum(around.mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS estimate, own.mean AS observed
FROM ($city_distances)
JOIN daily around ON around.ville_id = b
LEFT JOIN daily own ON own.ville_id = a AND own.date = around.date
WHERE a <> b AND km <= 30
GROUP BY a, around.date, own.mean
