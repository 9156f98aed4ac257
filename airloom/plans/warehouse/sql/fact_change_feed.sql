WITH pairs AS (
    SELECT fact_id, seq, unnest(['aqi', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS measure,
           unnest([f.aqi, f.co, f.no, f.no2, f.o3, f.so2, f.pm2_5, f.pm10, f.nh3]) AS old_value,
           unnest([i.aqi, i.co, i.no, i.no2, i.o3, i.so2, i.pm2_5, i.pm10, i.nh3]) AS new_value
    FROM ($incoming_readings) i
    JOIN ($wide_facts) f ON i.ville = f.nom AND i.pays IS NOT DISTINCT FROM f.pays AND i.timestamp_utc = f.timestamp_utc
)
SELECT fact_id, measure, old_value, new_value,
       CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'erased' ELSE 'revised' END AS change, seq
FROM pairs
WHERE old_value IS DISTINCT FROM new_value
