SELECT entry_no, ville, ok, ok AND entry_no = max(entry_no) OVER (PARTITION BY path) AS landed, path,
       CASE WHEN ok THEN replace(strftime(answered_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' END
           AS collected_at,
       entries
FROM ($poll_outcomes)
WHERE run_at = TIMESTAMPTZ '2025-01-12 01:00:00+00' AND attempt = 1
