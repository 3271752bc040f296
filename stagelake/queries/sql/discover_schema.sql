WITH described AS (
    SELECT row_number() OVER () AS place, *
    FROM (UNPIVOT (SELECT typeof(any_value(COLUMNS(*))) FROM silver)
          ON COLUMNS(*) INTO NAME column_name VALUE type)
)
SELECT CAST(row_number() OVER (ORDER BY column_name = 'country', place) AS INTEGER) AS position, column_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END AS data_type,
       column_name = 'country' AS is_partition
FROM described
