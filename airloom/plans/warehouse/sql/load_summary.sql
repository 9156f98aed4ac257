WITH sizes AS (SELECT (SELECT count(*) FROM reading_rows) AS sent, (SELECT count(*) FROM ($usable_readings)) AS usable),
actions AS (
    SELECT count(*) FILTER (action <> 'kept') AS loaded, count(*) FILTER (action = 'inserted') AS inserted,
           count(*) FILTER (action = 'updated') AS updated, count(*) FILTER (action = 'same') AS unchanged
    FROM (SELECT max(action) AS action FROM ($fact_upsert) GROUP BY nom, pays, timestamp_utc)
)
SELECT sent AS input_rows, sent - usable AS set_aside, usable - loaded AS superseded, actions.*,
       (SELECT count(*) FROM ($dim_city_upsert) WHERE action = 'inserted') AS new_cities,
       (SELECT count(DISTINCT timestamp_utc) FROM ($usable_readings) ANTI JOIN dim_temps USING (timestamp_utc))
           AS new_instants
FROM sizes, actions
