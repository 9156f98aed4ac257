FROM ($usable_readings) QUALIFY seq = max(seq) OVER (PARTITION BY ville, pays, timestamp_utc)
