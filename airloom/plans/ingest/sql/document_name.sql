SELECT seq,
       replace(ville || '/' || ville, ' ', '_') || CASE
           WHEN kind = 'current' THEN strftime(landed_at, '_current_%Y%m%dT%H%M%SZ.json')
           ELSE strftime(timestamp_utc, '_history_%Y-%m-%d.json') END AS path
FROM reading_rows
