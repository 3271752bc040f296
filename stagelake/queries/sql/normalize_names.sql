SELECT *, count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clashes
FROM (
    SELECT file_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS position,
           unnest(header) AS raw_name, unnest(names) AS column_name
    FROM csv_headers
)
