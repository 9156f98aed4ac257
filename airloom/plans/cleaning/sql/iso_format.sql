SELECT seq,
       replace(strftime(timestamp_utc, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text,
       replace(strftime(landed_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS landed_text
FROM reading_rows
