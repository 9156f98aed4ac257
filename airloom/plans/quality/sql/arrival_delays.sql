WITH delays AS (
    SELECT ville, pays, kind, floor((epoch_us(min(landed_at)) - epoch_us(timestamp_utc)) / 1e6)::BIGINT AS delay
    FROM ($usable_readings)
    GROUP BY ville, pays, kind, timestamp_utc
)
SELECT ville, pays, kind, count(*) AS readings, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_s,
       list(delay ORDER BY delay)[(19 * count(*) + 19) // 20] AS p95_s, max(delay) AS max_s,
       count(*) FILTER (delay > 86400) AS over_a_day
FROM delays
GROUP BY ville, pays, kind
