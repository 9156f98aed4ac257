-- All columns but fact_id, whose new values are open.
WITH incoming AS ($incoming_readings)
SELECT * EXCLUDE (latitude, longitude) FROM ($merged_facts)
