SELECT * EXCLUDE (aqi), CASE WHEN dt BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(dt) END AS timestamp_utc
FROM ($explode_readings)
