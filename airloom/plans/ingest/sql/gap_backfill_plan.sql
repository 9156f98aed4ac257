WITH cities AS (
    FROM city_catalog
    WHERE ville IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY ville, pays)
), incomplete AS (
    SELECT ville, c.pays, lat, lon, midnight::DATE AS day, 24 - count(DISTINCT heure) AS missing
    FROM cities c
    CROSS JOIN range(DATE '2024-10-11', DATE '2025-01-09', INTERVAL 1 DAY) days(midnight)
    LEFT JOIN ($wide_facts) f ON f.nom = c.ville AND f.pays IS NOT DISTINCT FROM c.pays AND f.date = midnight::DATE
    GROUP BY ALL
    HAVING missing > 0
)
SELECT ville, pays, min(day) AS start_day, max(day) + 1 AS end_day, lat, lon, count(*)::INT AS requests,
       sum(missing)::INT AS missing_hours
FROM (SELECT *, day - row_number() OVER (PARTITION BY ville, pays ORDER BY day)::INT AS run FROM incomplete)
GROUP BY ville, pays, lat, lon, run
