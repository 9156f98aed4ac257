SELECT source_name, landed_at, pos, entry.dt, entry.main.aqi FROM ($delivered_entries)
