SELECT ville, pays, timestamp_utc, aqi,
       nullif(COLUMNS(* EXCLUDE (ville, pays, timestamp_utc, aqi, seq, kind, versions)), 'NaN'::DOUBLE)
FROM ($dedup_keep_last)
