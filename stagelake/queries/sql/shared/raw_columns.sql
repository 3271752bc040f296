WITH named AS (
    SELECT dataset, column_name, count(*) AS file_count
    FROM (SELECT dataset, unnest(names) AS column_name FROM csv_headers WHERE NOT has_clash)
    GROUP BY ALL
), filled AS (
    SELECT dataset, column_name, count(text) AS filled_count,
           bool_and(regexp_full_match(text, '[+-]?\d{1,18}')) AS all_whole,
           bool_and(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS all_numbers
    FROM (SELECT dataset, unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS text
          FROM csv_cells)
    GROUP BY ALL
)
SELECT dataset, column_name,
       CASE WHEN all_whole THEN 'bigint' WHEN all_numbers THEN 'double' ELSE 'string' END AS data_type,
       file_count, coalesce(filled_count, 0) AS filled_count
FROM named LEFT JOIN filled USING (dataset, column_name)
