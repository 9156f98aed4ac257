FROM ($clean_csv_scan)
WHERE ville IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY ville, pays, timestamp_utc)
