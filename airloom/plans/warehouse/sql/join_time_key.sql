SELECT seq, timestamp_utc, temps_id FROM reading_rows JOIN dim_temps USING (timestamp_utc)
