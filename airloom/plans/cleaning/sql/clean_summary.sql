SELECT count(*) AS input_rows, count(*) - count(timestamp_utc) AS untimed_rows,
       count(timestamp_utc) - count(DISTINCT (ville, timestamp_utc)) FILTER (timestamp_utc IS NOT NULL)
           AS duplicate_rows,
       count(DISTINCT (ville, timestamp_utc)) FILTER (timestamp_utc IS NOT NULL) AS clean_rows,
       count(DISTINCT ville) FILTER (timestamp_utc IS NOT NULL) AS cities, count(DISTINCT timestamp_utc) AS instants,
       min(timestamp_utc) AS first_utc, max(timestamp_utc) AS last_utc
FROM reading_rows
