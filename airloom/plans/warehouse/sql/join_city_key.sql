SELECT seq, ville, r.pays, ville_id
FROM reading_rows r JOIN dim_ville d ON r.ville = d.nom AND r.pays IS NOT DISTINCT FROM d.pays
