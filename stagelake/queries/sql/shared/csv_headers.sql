SELECT file_id, split_part(file_name, '.', 1) AS dataset, landed_at, fields AS header,
       [lower(replace(field, ' ', '_')) FOR field IN fields] AS names,
       len(list_distinct(names)) < len(names) AS has_clash
FROM csv_lines JOIN raw_files USING (file_id)
WHERE is_header
