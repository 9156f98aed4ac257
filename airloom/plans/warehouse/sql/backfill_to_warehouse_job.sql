WITH outcomes AS ($history_outcomes), files AS ($fetched_files), incoming AS ($clean_rows)
SELECT nom, pays, timestamp_utc::DATE AS date, count(stored_id) AS facts_before, count(*) AS facts_after,
       count(*) FILTER (action = 'updated') AS revised
FROM ($merged_facts)
GROUP BY ALL
