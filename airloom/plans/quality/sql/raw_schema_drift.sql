WITH RECURSIVE walk(path, modified_at, key_path, value) AS (
    SELECT path, modified_at, NULL::VARCHAR, TRY_CAST(content AS JSON)
    FROM raw_files WHERE json_type(TRY_CAST(content AS JSON)) = 'OBJECT'
    UNION ALL
    SELECT w.path, w.modified_at,
           if(json_type(w.value) = 'ARRAY', w.key_path || '[]', concat_ws('.', w.key_path, child.key)), child.value
    FROM walk w, json_each(w.value) child
    WHERE json_type(w.value) IN ('OBJECT', 'ARRAY')
)
SELECT key_path,
       CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT path) AS files,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM walk
WHERE key_path IS NOT NULL
GROUP BY ALL
