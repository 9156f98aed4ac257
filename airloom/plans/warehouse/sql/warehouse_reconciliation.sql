WITH incoming AS ($incoming_entries)
SELECT nom, pays, timestamp_utc::DATE AS date,
       count(*) FILTER (action = 'same') AS equal, count(*) FILTER (action = 'updated') AS different,
       count(*) FILTER (action = 'inserted') AS only_in_feed, count(*) FILTER (action = 'kept') AS only_in_star
FROM ($merged_facts)
GROUP BY ALL
