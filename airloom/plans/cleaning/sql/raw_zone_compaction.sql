SELECT path, modified_at, modified_at::DATE AS landed_on,
       CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) END AS folder,
       strlen(content) AS bytes, sha256(content) AS content_sha256
FROM raw_files
