FROM fact_aqi JOIN dim_ville USING (ville_id) JOIN dim_temps USING (temps_id)
