-- All columns but ville_id, whose new values are open.
WITH places AS (
    FROM ($usable_readings)
    QUALIFY row_number() OVER (PARTITION BY ville, pays ORDER BY timestamp_utc DESC, seq DESC) = 1
)
SELECT coalesce(ville, nom) AS nom, coalesce(p.pays, d.pays) AS pays,
       if(ville IS NULL, d.latitude, p.latitude) AS latitude, if(ville IS NULL, d.longitude, p.longitude) AS longitude,
       CASE WHEN ville_id IS NULL THEN 'inserted'
            WHEN ville IS NULL THEN 'kept'
            WHEN p.latitude IS DISTINCT FROM d.latitude OR p.longitude IS DISTINCT FROM d.longitude THEN 'moved'
            ELSE 'same' END AS action,
       ville_id AS stored_id
FROM places p FULL JOIN dim_ville d ON p.ville = d.nom AND p.pays IS NOT DISTINCT FROM d.pays
