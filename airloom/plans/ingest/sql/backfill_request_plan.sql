SELECT entry_no, midnight::DATE AS day, ville, pays, lat, lon, epoch(midnight)::BIGINT AS start_epoch,
       start_epoch + 86400 AS end_epoch, replace(ville, ' ', '_') || '_history_' || day || '.json' AS source_name
FROM city_catalog, range(DATE '2024-10-14', DATE '2025-01-12', INTERVAL 1 DAY) days(midnight)
