SELECT source_name, landed_at, _meta, generate_subscripts(list, 1)::INT - 1 AS pos, unnest(list) AS entry
FROM feed_documents
