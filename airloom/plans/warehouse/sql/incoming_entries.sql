FROM ($flatten_readings)
WHERE ville IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ville, pays, timestamp_utc ORDER BY source_name DESC, landed_at DESC, pos DESC) = 1
