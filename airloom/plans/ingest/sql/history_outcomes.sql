-- The outcome of every request of the three-day backfill.
WITH calls AS (
    SELECT c.*, days.day::DATE AS day, epoch(days.day)::BIGINT AS start_epoch, start_epoch + 86400 AS end_epoch,
           tries.attempt::INT AS attempt
    FROM city_catalog c,
         range(DATE '2025-01-07', DATE '2025-01-10', INTERVAL 1 DAY) days(day),
         range(1, 4) tries(attempt)
), answered AS (
    SELECT q.* RENAME (attempt AS attempts), r.answered_at, r.http_status, r.body, r.error_text,
           replace(ville, ' ', '_') || '_history_' || day || '.json' AS source_name
    FROM calls q LEFT JOIN history_responses r USING (lat, lon, start_epoch, end_epoch, attempt)
    WHERE r.http_status IS NOT NULL OR q.attempt = 3
    QUALIFY row_number() OVER (PARTITION BY entry_no, day ORDER BY q.attempt) = 1
)
$assessed_answers
