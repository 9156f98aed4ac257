-- The facts with every impossible value turned into null.
SELECT fact_id, ville_id, temps_id, CASE WHEN aqi BETWEEN 1 AND 5 THEN aqi END AS aqi,
       CASE WHEN COLUMNS(* EXCLUDE (fact_id, ville_id, temps_id, aqi)) BETWEEN 0 AND 1.7976931348623157e308
            THEN COLUMNS(* EXCLUDE (fact_id, ville_id, temps_id, aqi)) END
FROM fact_aqi
