SELECT source_name, landed_at, pos, _meta.ville, _meta.pays, _meta.lat AS latitude, _meta.lon AS longitude,
       to_timestamp(entry.dt) AS timestamp_utc, entry.main.aqi, unnest(entry.components)
FROM ($delivered_entries)
WHERE entry.dt BETWEEN -62135596800 AND 253402300799
