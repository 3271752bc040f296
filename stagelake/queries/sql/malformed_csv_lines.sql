SELECT file_id, line_number,
       CASE WHEN len(fields) < len(header) THEN 'short' WHEN len(fields) > len(header) THEN 'long'
            WHEN fields = header THEN 'repeated_header' END AS fault,
       CAST(len(header) AS INTEGER) AS expected_fields, CAST(len(fields) AS INTEGER) AS found_fields,
       line AS line_text
FROM csv_lines JOIN csv_headers USING (file_id)
WHERE NOT is_header AND fault IS NOT NULL
