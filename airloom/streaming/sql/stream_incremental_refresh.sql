WITH incoming AS ($incoming_entries)
SELECT * EXCLUDE (action) FROM ($merged_facts)
