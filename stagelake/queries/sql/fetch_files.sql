SELECT source_id, url, string_split(url, '/')[-1] AS file_name,
       CASE WHEN url IS NULL THEN 'no_url' WHEN http_status IS NULL THEN 'unreachable'
            WHEN http_status != 200 THEN 'http_error' ELSE 'ok' END AS status,
       CASE WHEN http_status = 200 THEN octet_length(coalesce(body, ''::BLOB)) END AS size_bytes,
       CASE WHEN http_status = 200 THEN sha256(coalesce(body, ''::BLOB)) END AS sha256
FROM source_urls LEFT JOIN remote_files USING (url)
