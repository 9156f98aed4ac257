WITH outcomes AS (FROM ($poll_outcomes) WHERE run_at = TIMESTAMPTZ '2025-01-12 00:00:00+00' AND attempt = 1),
files AS (SELECT path, content FROM raw_files UNION ALL FROM ($fetched_files) ANTI JOIN raw_files USING (path)),
incoming AS (FROM ($clean_rows) WHERE ville IS NOT NULL AND NOT EXISTS (FROM outcomes WHERE NOT ok))
SELECT * EXCLUDE (action) FROM ($merged_facts)
