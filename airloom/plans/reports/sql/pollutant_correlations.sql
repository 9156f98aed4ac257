WITH measured AS (
    SELECT fact_id, ville_id, unnest(range(8)) AS place, unnest([co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS value,
           unnest(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS pollutant
    FROM ($valid_facts)
)
SELECT a.ville_id, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS readings,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM measured a JOIN measured b ON a.fact_id = b.fact_id AND a.place < b.place
WHERE a.value IS NOT NULL AND b.value IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 24
