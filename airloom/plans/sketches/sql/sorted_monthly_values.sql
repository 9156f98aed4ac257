SELECT pays, annee, mois, pollutant, list(value ORDER BY value) AS sorted
FROM ($pollutant_values) JOIN dim_ville USING (ville_id)
WHERE value IS NOT NULL
GROUP BY ALL
