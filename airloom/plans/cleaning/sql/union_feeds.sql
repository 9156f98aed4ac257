WITH files AS (FROM raw_files) FROM ($file_readings)
