WITH latest AS (
    SELECT seq, ville, pays, kind, epoch_us(timestamp_utc) AS micros, aqi,
           CASE WHEN pm2_5 >= 0 AND isfinite(pm2_5) THEN pm2_5 END AS pm2_5
    FROM ($usable_readings)
    QUALIFY seq = max(seq) OVER (PARTITION BY ville, pays, kind, timestamp_utc)
), pairs AS (
    SELECT c.ville, c.pays, c.aqi = h.aqi AS same, abs(c.micros - h.micros) / 1e6 AS gap,
           abs(c.pm2_5 - h.pm2_5) AS error
    FROM latest c
    LEFT JOIN latest h ON h.kind = 'history' AND h.ville = c.ville AND h.pays IS NOT DISTINCT FROM c.pays
        AND abs(c.micros - h.micros) <= 7200e6
    WHERE c.kind = 'current'
    QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY gap, h.micros) = 1
)
SELECT ville, pays, count(*) AS polled, count(gap) AS paired, count(*) FILTER (same) AS same_aqi,
       avg(gap) AS mean_gap_s, avg(error) AS mean_pm2_5_error
FROM pairs
GROUP BY ALL
