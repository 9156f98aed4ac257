WITH files AS (FROM raw_files),
documents AS (
    SELECT path, status, CASE WHEN status = 'accepted' THEN any_value(meta) END AS label,
           CASE WHEN status = 'accepted' AND bool_or(has_list) THEN count(pos)::INT END AS entries
    FROM ($file_entries)
    WHERE status <> 'ignored'
    GROUP BY path, status
)
SELECT path, status, label ->> 'ville' AS ville, label ->> 'pays' AS pays, (label ->> 'lat')::DOUBLE AS lat,
       (label ->> 'lon')::DOUBLE AS lon, label ->> 'collected_at' AS collected_at, entries
FROM documents
