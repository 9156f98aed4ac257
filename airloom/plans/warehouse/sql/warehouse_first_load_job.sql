-- All columns but the ids, whose values are open.
SELECT * EXCLUDE (line_no, status, ville, latitude, longitude), ville AS nom,
       first(latitude) OVER newest_first AS latitude, first(longitude) OVER newest_first AS longitude,
       $calendar_columns
FROM ($incoming_lines)
WINDOW newest_first AS (PARTITION BY ville, pays ORDER BY timestamp_utc DESC)
