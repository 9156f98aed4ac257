-- The raw files that "outcomes" land.
SELECT path,
       body[:-2] || ',"_meta":' || json_object('ville', ville, 'pays', pays, 'lat', lat, 'lon', lon) || '}' AS content
FROM outcomes
WHERE ok
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY path)
