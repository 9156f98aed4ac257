-- The stored facts, by natural key, after "incoming" is loaded.
WITH sent AS (
    SELECT *, ville AS nom, struct_pack(aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3) AS measures FROM incoming
), held AS (
    SELECT *, struct_pack(aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3) AS measures FROM ($wide_facts)
), merged AS (
    SELECT coalesce(s.nom, h.nom) AS nom, coalesce(s.pays, h.pays) AS pays, h.latitude, h.longitude,
           coalesce(s.timestamp_utc, h.timestamp_utc) AS timestamp_utc, unnest(coalesce(s.measures, h.measures)),
           CASE WHEN h.nom IS NULL THEN 'inserted'
                WHEN s.nom IS NULL THEN 'kept'
                WHEN s.measures IS DISTINCT FROM h.measures THEN 'updated'
                ELSE 'same' END AS action,
           h.fact_id AS stored_id
    FROM sent s FULL JOIN held h
        ON s.nom = h.nom AND s.pays IS NOT DISTINCT FROM h.pays AND s.timestamp_utc = h.timestamp_utc
), places AS (
    FROM sent QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY nom, pays)
)
SELECT m.* REPLACE (
    if(p.nom IS NULL, m.latitude, p.latitude) AS latitude, if(p.nom IS NULL, m.longitude, p.longitude) AS longitude)
FROM merged m LEFT JOIN places p ON m.nom = p.nom AND m.pays IS NOT DISTINCT FROM p.pays
