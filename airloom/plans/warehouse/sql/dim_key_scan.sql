SELECT 'dim_ville' AS table_name, ville_id AS id, nom, pays FROM dim_ville
UNION ALL BY NAME
SELECT 'dim_temps' AS table_name, temps_id AS id, timestamp_utc FROM dim_temps
