WITH exported AS (
    SELECT 1 AS run_no, * FROM (
        WITH files AS (FROM raw_files WHERE modified_at < TIMESTAMPTZ '2025-01-10 00:00:00+00') FROM ($clean_rows))
    UNION ALL
    SELECT 2, * FROM (WITH files AS (FROM raw_files) FROM ($clean_rows))
), records AS (
    SELECT * EXCLUDE (path, pos) REPLACE (nullif(pays, '') AS pays),
           struct_pack(aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3) AS measures
    FROM exported
    WHERE ville <> ''
)
SELECT * EXCLUDE (measures),
       CASE WHEN row_number() OVER runs = 1 THEN 'inserted'
            WHEN lag(measures) OVER runs IS DISTINCT FROM measures THEN 'updated'
            ELSE 'same' END AS action
FROM records
WINDOW runs AS (PARTITION BY ville, pays, timestamp_utc ORDER BY run_no)
