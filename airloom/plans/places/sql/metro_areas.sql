WITH RECURSIVE links AS MATERIALIZED (FROM ($city_distances) WHERE km <= 15),
reach(ville_id, other) AS (
    SELECT ville_id, ville_id FROM dim_ville
    UNION
    SELECT ville_id, b FROM reach JOIN links ON other = a
)
SELECT ville_id, min(other) AS area_id, count(*) AS area_cities FROM reach GROUP BY ville_id
