WITH measured AS (
    SELECT ville_id, unnest(['aqi', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS measure,
           unnest([aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS value
    FROM fact_aqi
), assessed AS (
    SELECT *,
           CASE WHEN if(measure = 'aqi', value BETWEEN 1 AND 5, value >= 0 AND isfinite(value)) THEN value END AS good
    FROM measured
)
SELECT ville_id, measure, count(*) AS facts,
       count(*) - count(value) AS null_values, count(value) - count(good) AS invalid,
       count(*) FILTER (good = 0) AS zeros, count(DISTINCT good) AS distinct_values,
       min(good) AS min_value, max(good) AS max_value
FROM assessed
GROUP BY ALL
