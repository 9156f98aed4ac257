-- The outcome of every catalog row in every attempt that a recorded run could make.
WITH requests AS (
    SELECT c.*, runs.run_at, tries.attempt::INT AS attempt
    FROM city_catalog c, (SELECT DISTINCT run_at FROM current_responses) runs, range(1, 4) tries(attempt)
), answered AS (
    SELECT q.*, r.answered_at, r.http_status, r.body, r.error_text,
           replace(ville, ' ', '_') || strftime(r.answered_at, '_current_%Y%m%dT%H%M%SZ.json') AS source_name
    FROM requests q LEFT JOIN current_responses r USING (run_at, attempt, lat, lon)
)
$assessed_answers
