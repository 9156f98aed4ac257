SELECT entry_no, ville, answered_at, http_status, ok, cause, body, error_text
FROM ($poll_outcomes)
WHERE run_at = TIMESTAMPTZ '2025-01-12 01:00:00+00' AND attempt = 1
