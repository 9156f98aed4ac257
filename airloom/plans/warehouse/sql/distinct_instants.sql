SELECT DISTINCT timestamp_utc FROM reading_rows WHERE timestamp_utc IS NOT NULL
