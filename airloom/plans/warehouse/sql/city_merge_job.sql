WITH whole AS (
    FROM fact_aqi SEMI JOIN dim_temps USING (temps_id)
), cities AS (
    SELECT ville_id, first_value(ville_id) OVER (
        PARTITION BY trim(regexp_replace(lower(nfc_normalize(nom)), '[_ \t\n\v\f\r]+', ' ', 'g'), ' '), pays
        ORDER BY (SELECT count(*) FROM whole w WHERE w.ville_id = v.ville_id) DESC, ville_id) AS survivor_id
    FROM dim_ville v
), ranked AS (
    SELECT fact_id, survivor_id,
           row_number() OVER (
               PARTITION BY survivor_id, temps_id ORDER BY ville_id <> survivor_id, fact_id DESC) AS place
    FROM whole JOIN cities USING (ville_id)
)
SELECT f.* RENAME (ville_id AS old_ville_id), v.ville_id, v.nom, v.pays,
       CASE WHEN place IS DISTINCT FROM 1 THEN 'set_aside'
            WHEN f.ville_id = v.ville_id THEN 'kept'
            ELSE 'moved' END AS action
FROM fact_aqi f LEFT JOIN ranked r USING (fact_id) LEFT JOIN dim_ville v ON v.ville_id = r.survivor_id
