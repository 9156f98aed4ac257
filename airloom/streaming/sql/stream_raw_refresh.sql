WITH files AS (FROM raw_files),
incoming AS (FROM ($clean_rows) WHERE ville IS NOT NULL)
SELECT * EXCLUDE (action) FROM ($merged_facts)
