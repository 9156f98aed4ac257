SELECT source_name, landed_at, _meta.ville, _meta.pays, coalesce(len(list), 0)::INT AS entries,
       count(*) OVER (PARTITION BY source_name) AS deliveries,
       count(DISTINCT landed_at) OVER (PARTITION BY source_name) AS versions
FROM feed_documents
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY landed_at DESC) = 1
