WITH ranked AS (
    SELECT annee, mois, row_number() OVER (PARTITION BY annee, mois ORDER BY round(avg(pm2_5), 9) DESC, ville_id)::INT
               AS city_rank,
           ville_id, nom, pays, count(pm2_5) AS readings, avg(pm2_5) AS mean_pm2_5
    FROM ($timed_values) JOIN dim_ville USING (ville_id)
    GROUP BY annee, mois, ville_id, nom, pays
    HAVING count(pm2_5) >= 24
)
SELECT r.*, earlier.city_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.ville_id = r.ville_id AND earlier.annee * 12 + earlier.mois + 1 = r.annee * 12 + r.mois
WHERE r.city_rank <= 10
