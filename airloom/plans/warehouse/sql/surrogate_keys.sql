WITH loads AS (
    SELECT *, CASE WHEN landed_at::DATE < '2025-01-09' THEN 1 WHEN landed_at::DATE < '2025-01-11' THEN 2 ELSE 3 END AS n
    FROM ($usable_readings)
)
SELECT ville, pays, timestamp_utc, row_number() OVER (ORDER BY min(n), timestamp_utc, ville, pays NULLS LAST) AS id,
       min(n) AS first_load, max(n) AS last_load
FROM loads
GROUP BY ville, pays, timestamp_utc
