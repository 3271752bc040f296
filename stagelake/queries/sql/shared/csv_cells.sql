-- The data lines of the readable files, each as a map from column name to value.
SELECT file_id, dataset,
       map(names, [nullif(fields[place], '') FOR place IN range(1, len(names) + 1)]) AS cells
FROM csv_lines JOIN csv_headers USING (file_id)
WHERE NOT is_header AND NOT has_clash
