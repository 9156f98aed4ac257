FROM ($file_readings)
QUALIFY row_number() OVER (PARTITION BY ville, timestamp_utc ORDER BY path DESC, pos DESC) = 1
