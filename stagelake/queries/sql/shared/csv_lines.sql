-- Every line of the raw files that is not blank, cut into fields.
WITH files AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM raw_files
)
SELECT file_id, line_number, line,
       line_number = min(line_number) OVER (PARTITION BY file_id) AS is_header,
       [regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM files)
WHERE trim(line, ' ') != ''
