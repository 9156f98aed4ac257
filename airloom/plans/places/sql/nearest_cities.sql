SELECT a AS ville_id, row_number() OVER (PARTITION BY a ORDER BY round(km, 6), b)::INT AS neighbour_rank,
       b AS neighbour_id, km AS distance_km
FROM ($city_distances)
WHERE a <> b AND km <= 100
QUALIFY neighbour_rank <= 3
