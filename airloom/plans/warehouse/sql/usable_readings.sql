FROM reading_rows WHERE ville IS NOT NULL AND timestamp_utc IS NOT NULL
