WITH records AS (
    SELECT line_no,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|".*|[^,]*),', 1)] AS f
    FROM clean_lines
    WHERE line NOT IN ('', 'ville,pays,latitude,longitude,timestamp_utc,aqi,co,no,no2,o3,so2,pm2_5,pm10,nh3')
), assessed AS (
    SELECT line_no,
           CASE WHEN len(f) <> 14 THEN 'bad_fields'
                WHEN TRY_CAST(f[5] AS TIMESTAMPTZ) IS NULL
                    OR NOT regexp_full_match(f[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN 'bad_time'
                WHEN list_count([x FOR x IN f[3:4] || f[6:] IF isfinite(TRY_CAST(x AS DOUBLE)) IS NOT TRUE]) > 0
                    OR TRY_CAST(f[6] AS DOUBLE) % 1 <> 0 THEN 'bad_number'
                ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM records
)
SELECT line_no, status, v[1] AS ville, v[2] AS pays, v[3]::DOUBLE AS latitude, v[4]::DOUBLE AS longitude,
       v[5]::TIMESTAMPTZ AS timestamp_utc, v[6]::DOUBLE::INT AS aqi, v[7]::DOUBLE AS co, v[8]::DOUBLE AS no,
       v[9]::DOUBLE AS no2, v[10]::DOUBLE AS o3, v[11]::DOUBLE AS so2, v[12]::DOUBLE AS pm2_5, v[13]::DOUBLE AS pm10,
       v[14]::DOUBLE AS nh3
FROM assessed
