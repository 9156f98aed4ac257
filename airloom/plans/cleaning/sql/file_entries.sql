-- Every entry of every row of "files", beside the status of its file. A file without entries has one row with none.
WITH parsed AS (
    SELECT path, TRY_CAST(content AS JSON) AS doc FROM files
), entries AS (
    SELECT path, unnest(doc -> '$.list[*]') AS entry, generate_subscripts(doc -> '$.list[*]', 1)::INT - 1 AS pos
    FROM parsed WHERE json_type(doc, 'list') = 'ARRAY'
), assessed AS (
    SELECT *, coalesce(json_type(entry, 'dt') <> 'NULL', false) AS timed,
           json_type(doc, '_meta') <> 'OBJECT' OR json_type(doc, 'list') <> 'ARRAY'
               OR (pos IS NOT NULL AND json_type(entry) IS DISTINCT FROM 'OBJECT')
               OR (timed AND (json_type(entry, 'main') <> 'OBJECT' OR json_type(entry, 'components') <> 'OBJECT'))
               AS bad_shape,
           NOT list_has_all(['NULL', 'VARCHAR'], json_type(doc, ['/_meta/ville', '/_meta/pays']))
               OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc -> '_meta', ['lat', 'lon']))
               OR timed AND (
                   NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(entry, ['/dt', '/main/aqi']))
                   OR TRY_CAST(entry ->> 'dt' AS HUGEINT) NOT BETWEEN -62135596800 AND 253402300799
                   OR TRY_CAST(entry ->> '/main/aqi' AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647
                   OR NOT list_has_all(
                       ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                       json_type(entry -> 'components', ['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']))
               ) AS bad_value
    FROM parsed LEFT JOIN entries USING (path)
)
SELECT path, doc -> '_meta' AS meta, json_exists(doc, 'list') AS has_list, pos, entry, timed,
       CASE WHEN len(string_split(path, '/')) <> 2 OR NOT ends_with(path, '.json') THEN 'ignored'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN bool_or(bad_shape) OVER (PARTITION BY path) THEN 'bad_shape'
            WHEN bool_or(bad_value) OVER (PARTITION BY path) THEN 'bad_value'
            ELSE 'accepted' END AS status
FROM assessed
