WITH centred AS (
    SELECT *, median(value) OVER (PARTITION BY ville_id, date, pollutant) AS day_median
    FROM ($pollutant_values)
    WHERE pollutant IN ('pm2_5', 'pm10') AND value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ville_id, date, pollutant) >= 8
)
SELECT fact_id, pollutant, ville_id, timestamp_utc, value AS reading, day_median,
       median(abs(value - day_median)) OVER (PARTITION BY ville_id, date, pollutant) AS day_mad,
       (value - day_median) / nullif(day_mad, 0) AS score
FROM centred
QUALIFY round(score, 6) > 8
