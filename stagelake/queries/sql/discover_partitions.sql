WITH folders AS (
    SELECT array_to_string(segments[1:3], '/') AS folder, segments[2] AS dataset, segments[3][9:] AS escaped,
           count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           max(modified_at) AS last_modified
    FROM stored_files
    WHERE len(segments) = 4 AND segments[1] = 'gold' AND starts_with(segments[3], 'country=')
    GROUP BY ALL
)
SELECT folder, dataset,
       CASE WHEN escaped != '__HIVE_DEFAULT_PARTITION__' THEN coalesce(array_to_string(
           [CASE WHEN len(token) = 3 THEN chr(CAST('0x' || token[2:] AS INTEGER)) ELSE token END
            FOR token IN regexp_extract_all(escaped, '(?s)%[0-9A-Fa-f]{2}|.')], ''), '') END AS country,
       file_count, total_bytes, last_modified,
       folder NOT IN (SELECT regexp_replace(folder, '/$', '') FROM catalog_partitions) AS is_new
FROM folders
