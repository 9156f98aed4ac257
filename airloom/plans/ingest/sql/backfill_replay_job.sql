WITH outcomes AS ($history_outcomes),
landed AS (
    SELECT path, max(entry_no) AS entry_no, arg_max(entries, entry_no) AS entries FROM outcomes WHERE ok GROUP BY path
)
SELECT path,
       CASE WHEN entry_no IS NOT NULL AND content IS NULL THEN 'added'
            WHEN entry_no IS NOT NULL THEN 'replaced'
            WHEN path IN (SELECT target FROM outcomes) THEN 'kept_after_failure'
            ELSE 'untouched' END AS state,
       entry_no, entries, CASE WHEN entry_no IS NULL THEN sha256(content) END AS content_sha256
FROM raw_files FULL JOIN landed USING (path)
