SELECT file_id,
       first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id,
       count(*) OVER (PARTITION BY content) AS copies, strlen(content) AS size_bytes
FROM raw_files
WHERE content != ''
QUALIFY file_id != original_file_id
