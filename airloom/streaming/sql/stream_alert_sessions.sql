WITH instants AS (
    SELECT ville, pays, timestamp_utc, max(aqi) AS aqi,
           (timestamp_utc - lag(timestamp_utc) OVER (PARTITION BY ville, pays ORDER BY timestamp_utc)
               <= INTERVAL 2 HOUR) IS NOT TRUE AS opens
    FROM ($usable_readings)
    WHERE aqi IN (4, 5)
    GROUP BY ville, pays, timestamp_utc
)
SELECT ville, pays, min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc, count(*) AS instants,
       max(aqi) AS peak_aqi
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY ville, pays ORDER BY timestamp_utc) AS alert FROM instants)
GROUP BY ville, pays, alert
