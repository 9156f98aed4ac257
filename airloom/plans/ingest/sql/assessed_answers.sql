-- Continues a WITH clause that defines "answered".
SELECT * REPLACE (regexp_replace(error_text, 'appid=[^&\s]*', 'appid=***', 'g') AS error_text),
       CASE WHEN http_status IS NULL THEN 'network'
            WHEN http_status >= 400 THEN 'http'
            WHEN json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'body'
            WHEN ville IS NULL THEN 'no_name' END AS cause,
       cause IS NULL AS ok,
       replace(ville, ' ', '_') || '/' || source_name AS target,
       CASE WHEN ok THEN target END AS path,
       CASE WHEN ok THEN coalesce(json_array_length(TRY_CAST(body AS JSON), 'list'), 0)::INT END AS entries
FROM answered
