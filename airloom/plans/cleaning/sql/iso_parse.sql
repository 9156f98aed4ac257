SELECT source_name, landed_at, _meta.collected_at,
       CASE WHEN regexp_full_match(_meta.collected_at, '.{10}T.{8}(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(_meta.collected_at AS TIMESTAMPTZ) END AS collected_utc
FROM feed_documents
