SELECT (ville, pays) AS city, count(*) AS readings FROM reading_rows WHERE ville IS NOT NULL GROUP BY ALL
