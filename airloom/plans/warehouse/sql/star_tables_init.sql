WITH sizes(table_name, size) AS (
    SELECT 'dim_ville', count(*) FROM dim_ville
    UNION ALL SELECT 'dim_temps', count(*) FROM dim_temps
    UNION ALL SELECT 'fact_aqi', count(*) FROM fact_aqi
)
SELECT phase, table_name, if(phase = 'created', 0, size) AS row_count, if(phase = 'filled', size, 0) AS added_rows,
       0::BIGINT AS changed_rows, 0::BIGINT AS removed_rows
FROM sizes, unnest(['created', 'filled', 'created_again']) phases(phase)
