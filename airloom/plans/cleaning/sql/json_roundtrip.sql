-- All columns but json_text, whose spacing and number format are open.
SELECT DISTINCT source_name, landed_at, _meta.ville, _meta.pays, collected_utc, len(list)::INT AS entries,
       list_min([e.dt FOR e IN list]) AS first_dt, list_max([e.dt FOR e IN list]) AS last_dt,
       list_max([e.components.pm2_5 FOR e IN list]) AS max_pm2_5
FROM feed_documents JOIN ($iso_parse) USING (source_name, landed_at)
