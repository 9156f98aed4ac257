WITH first_run AS ($history_outcomes),
second_run AS (
    WITH calls AS (
        SELECT entry_no, day, ville, pays, lat, lon, start_epoch, end_epoch, source_name, cause AS first_cause,
               tries.try, (attempts + tries.try)::INT AS attempt
        FROM first_run, range(1, 4) tries(try)
        WHERE NOT ok
    ), answered AS (
        SELECT q.* RENAME (attempt AS attempts), r.answered_at, r.http_status, r.body, r.error_text
        FROM calls q LEFT JOIN history_responses r USING (lat, lon, start_epoch, end_epoch, attempt)
        WHERE r.http_status IS NOT NULL OR q.try = 3
        QUALIFY row_number() OVER (PARTITION BY entry_no, day ORDER BY q.attempt) = 1
    )
    $assessed_answers
), holders AS (
    SELECT path, max(entry_no) AS holder
    FROM (SELECT path, entry_no FROM first_run UNION ALL SELECT path, entry_no FROM second_run)
    GROUP BY path
)
SELECT entry_no, day, ville, first_cause, cause, attempts, ok AND entry_no = holder AS landed, path, entries
FROM second_run LEFT JOIN holders USING (path)
