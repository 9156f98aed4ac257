SELECT 'current' AS feed, entry_no, NULL::DATE AS day, ville, lat, lon, cause, http_status, error_text
FROM ($poll_outcomes)
WHERE NOT ok AND run_at = TIMESTAMPTZ '2025-01-12 02:00:00+00' AND attempt = 1
UNION ALL
SELECT 'history', entry_no, day, ville, lat, lon, cause, http_status, error_text
FROM ($history_outcomes)
WHERE NOT ok
