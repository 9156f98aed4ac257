SELECT *, date_trunc('hour', timestamp_utc) AS hour_utc FROM ($valid_facts) JOIN dim_temps USING (temps_id)
