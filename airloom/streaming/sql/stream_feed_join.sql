WITH latest AS (FROM ($usable_readings) QUALIFY seq = max(seq) OVER (PARTITION BY ville, pays, kind, timestamp_utc))
SELECT c.ville, c.pays, c.timestamp_utc, c.aqi, h.seq AS history_seq, h.aqi AS history_aqi,
       CASE WHEN h.seq IS NULL THEN 'waiting'
            WHEN c.aqi IS NULL OR h.aqi IS NULL THEN 'unknown'
            WHEN c.aqi = h.aqi THEN 'confirmed'
            ELSE 'differs' END AS status
FROM latest c
LEFT JOIN latest h ON h.kind = 'history' AND h.ville = c.ville AND h.pays IS NOT DISTINCT FROM c.pays
    AND h.timestamp_utc = date_trunc('hour', c.timestamp_utc)
WHERE c.kind = 'current'
