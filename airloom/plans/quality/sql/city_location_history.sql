WITH moves AS (
    SELECT *, [latitude, longitude] IS DISTINCT FROM lag([latitude, longitude])
                  OVER (PARTITION BY ville, pays ORDER BY landed_at, seq) AS moved
    FROM reading_rows
    WHERE ville IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), versions AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY ville, pays ORDER BY landed_at, seq)::INT AS version FROM moves
)
SELECT ville, pays, version, latitude, longitude, min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY ville, pays ORDER BY version) AS valid_to, count(*) AS readings
FROM versions
GROUP BY ville, pays, version, latitude, longitude
