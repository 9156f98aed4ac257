WITH actions AS (
    SELECT 'dim_ville' AS table_name, action FROM ($dim_city_upsert)
    UNION ALL SELECT 'dim_temps', 'kept' FROM dim_temps
    UNION ALL SELECT 'dim_temps', 'inserted'
              FROM (SELECT timestamp_utc FROM ($usable_readings) EXCEPT SELECT timestamp_utc FROM dim_temps)
    UNION ALL SELECT 'fact_aqi', action FROM ($fact_upsert)
    UNION ALL SELECT 'fact_aqi', 'kept' FROM fact_aqi ANTI JOIN ($wide_facts) USING (fact_id)
    UNION ALL SELECT unnest(['dim_ville', 'dim_temps', 'fact_aqi']), NULL
)
SELECT phase, table_name,
       count(action) FILTER (action <> 'inserted' OR phase IN ('restarted', 'repeated')) AS row_count,
       count(*) FILTER (phase = 'restarted' AND action = 'inserted') AS added_rows,
       count(*) FILTER (phase = 'restarted' AND action IN ('moved', 'updated')) AS changed_rows,
       0::BIGINT AS removed_rows
FROM actions, unnest(['before', 'stopped', 'restarted', 'repeated']) phases(phase)
GROUP BY phase, table_name
