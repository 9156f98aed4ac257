-- Every two located cities in both directions, and each with itself.
SELECT a, b, $great_circle_km AS km
FROM (SELECT ville_id AS a, latitude AS lat_a, longitude AS lon_a FROM ($located_cities)),
     (SELECT ville_id AS b, latitude AS lat_b, longitude AS lon_b FROM ($located_cities))
