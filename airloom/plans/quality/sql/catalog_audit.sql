SELECT entry_no, ville, pays,
       (ville IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) IS NOT TRUE AS unusable,
       min(entry_no) OVER (PARTITION BY ville, pays) AS first_entry_no,
       count(DISTINCT (lat, lon)) OVER (PARTITION BY ville, pays) > 1 AS coordinate_conflict,
       ville IS NOT NULL AND count(DISTINCT (ville, pays)) OVER (PARTITION BY replace(ville, ' ', '_')) > 1
           AS slug_clash,
       (SELECT min(ville_id) FROM dim_ville d WHERE d.nom = c.ville AND d.pays IS NOT DISTINCT FROM c.pays) AS ville_id
FROM city_catalog c
