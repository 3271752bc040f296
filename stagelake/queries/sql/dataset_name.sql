SELECT file_id, file_name, split_part(file_name, '.', 1) AS dataset FROM raw_files
