-- All columns but temps_id, whose new values are open.
SELECT * RENAME (temps_id AS stored_id) FROM dim_temps
UNION ALL BY NAME
FROM ($dim_time_build) ANTI JOIN dim_temps USING (timestamp_utc)
