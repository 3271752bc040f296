WITH steps AS (
    SELECT dataset, file_id, names, lag(file_id) OVER deliveries AS previous_file_id,
           lag(names) OVER deliveries AS previous_names
    FROM csv_headers
    WINDOW deliveries AS (PARTITION BY dataset ORDER BY landed_at, file_id)
)
SELECT dataset, file_id, previous_file_id, column_name,
       CASE WHEN list_contains(names, column_name) THEN 'added' ELSE 'dropped' END AS change
FROM (SELECT *, unnest(list_distinct(names || previous_names)) AS column_name FROM steps)
WHERE list_contains(names, column_name) != list_contains(previous_names, column_name)
