WITH RECURSIVE smog AS MATERIALIZED (
    SELECT DISTINCT ville_id, date FROM ($timed_values) SEMI JOIN ($located_cities) USING (ville_id) WHERE aqi >= 4
), links AS MATERIALIZED (
    SELECT a, s.date AS date_a, b, t.date AS date_b
    FROM ($city_distances) JOIN smog s ON s.ville_id = a JOIN smog t ON t.ville_id = b
    WHERE km <= 30 AND abs(s.date - t.date) <= 1
), reach(ville_id, date, other, other_date) AS (
    SELECT ville_id, date, ville_id, date FROM smog
    UNION
    SELECT ville_id, date, b, date_b FROM reach JOIN links ON other = a AND other_date = date_a
)
SELECT ville_id, date, min(other_date) AS event_start, first(other ORDER BY other_date, other) AS origin_id,
       max(other_date) AS event_end, count(DISTINCT other) AS event_cities, count(*) AS event_days
FROM reach
GROUP BY ALL
