SELECT level,
       CASE level WHEN 'day' THEN timestamp_utc WHEN 'month' THEN date_trunc('month', timestamp_utc) END::DATE
           AS period_start,
       count(*) AS row_count, count(DISTINCT ville) AS cities, count(DISTINCT timestamp_utc) AS instants,
       count(DISTINCT (ville, timestamp_utc)) AS clean_rows
FROM ($usable_readings), unnest(['day', 'month', 'total']) levels(level)
GROUP BY ALL
