-- Every reading of the accepted rows of "files", with its origin.
SELECT meta ->> 'ville' AS ville, meta ->> 'pays' AS pays,
       (meta ->> 'lat')::DOUBLE AS latitude, (meta ->> 'lon')::DOUBLE AS longitude,
       to_timestamp((entry ->> 'dt')::BIGINT) AS timestamp_utc, (entry ->> '/main/aqi')::INT AS aqi,
       (entry ->> '/components/co')::DOUBLE AS co, (entry ->> '/components/no')::DOUBLE AS no,
       (entry ->> '/components/no2')::DOUBLE AS no2, (entry ->> '/components/o3')::DOUBLE AS o3,
       (entry ->> '/components/so2')::DOUBLE AS so2, (entry ->> '/components/pm2_5')::DOUBLE AS pm2_5,
       (entry ->> '/components/pm10')::DOUBLE AS pm10, (entry ->> '/components/nh3')::DOUBLE AS nh3,
       path, pos
FROM ($file_entries)
WHERE status = 'accepted' AND timed
