WITH incoming AS ($incoming_lines)
SELECT * REPLACE (if(action IN ('updated', 'same'), 'matched', action) AS action) FROM ($merged_facts)
