WITH batches AS (
    SELECT *, least(greatest(landed_at::DATE - DATE '2025-01-06', 1), 5)::INT AS batch
    FROM reading_rows WHERE timestamp_utc IS NOT NULL
)
SELECT ville AS nom, pays, timestamp_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       min(batch) OVER (PARTITION BY ville, pays, timestamp_utc) AS first_batch, batch AS last_batch
FROM batches
WHERE batch NOT IN (SELECT batch FROM batches WHERE ville IS NULL)
QUALIFY row_number() OVER (PARTITION BY ville, pays, timestamp_utc ORDER BY batch DESC, seq DESC) = 1
