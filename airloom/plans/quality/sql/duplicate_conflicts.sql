SELECT ville, timestamp_utc, count(*) AS versions, count(DISTINCT measures) AS value_sets,
       count(DISTINCT [pays]) AS countries, count(DISTINCT kind) AS feeds, max(seq) AS kept_seq,
       CASE WHEN countries > 1 THEN 'name_clash' WHEN value_sets > 1 THEN 'revised' ELSE 'repeat' END AS verdict,
       (list_unique(flatten(list(filled))) - len(arg_max(filled, seq)))::INT AS lost_values
FROM (SELECT *, [i FOR i IN range(1, 10) IF measures[i] IS NOT NULL] AS filled
      FROM (SELECT *, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS measures FROM reading_rows))
WHERE timestamp_utc IS NOT NULL
GROUP BY ville, timestamp_utc
HAVING count(*) > 1
