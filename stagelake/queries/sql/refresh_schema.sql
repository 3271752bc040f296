WITH registered AS (
    SELECT dataset, column_name, arg_max(data_type, column_id) AS old_type FROM catalog_columns GROUP BY ALL
)
SELECT dataset, column_name,
       CASE WHEN old_type IS NULL THEN 'added'
            WHEN data_type IS NOT NULL THEN 'retyped'
            WHEN dataset IN (SELECT dataset FROM raw_columns) THEN 'removed'
            ELSE 'table_missing' END AS change,
       old_type, data_type AS new_type
FROM registered FULL JOIN raw_columns USING (dataset, column_name)
WHERE old_type IS DISTINCT FROM data_type
