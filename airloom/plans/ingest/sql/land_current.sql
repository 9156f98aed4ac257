SELECT path, answered_at AS modified_at, entries
FROM ($poll_outcomes)
WHERE ok AND run_at = TIMESTAMPTZ '2025-01-12 01:00:00+00' AND attempt = 1
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY path)
