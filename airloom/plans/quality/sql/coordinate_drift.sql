WITH newest AS (
    SELECT _meta.ville, _meta.pays, _meta.lat AS lat_a, _meta.lon AS lon_a, coord.lat AS lat_b, coord.lon AS lon_b,
           list_count([lat_a, lon_a, lat_b, lon_b]) = 4 AS complete,
           CASE WHEN complete AND (lat_a <> lat_b OR lon_a <> lon_b) THEN $great_circle_km END AS km
    FROM feed_documents
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY landed_at DESC) = 1
)
SELECT ville, pays, count(*) AS documents, count(*) FILTER (complete) AS compared, count(km) AS drifted,
       avg(km) AS mean_km, max(km) AS max_km
FROM newest
WHERE ville IS NOT NULL
GROUP BY ALL
