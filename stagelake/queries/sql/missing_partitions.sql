WITH objects AS (
    SELECT string_split(object_path, '/') AS segments,
           CASE WHEN len(segments) > 1 THEN array_to_string(segments[:-2], '/') END AS parent,
           size_bytes > 0 AND NOT regexp_matches(object_path, '(^|/)[_.]') AS is_data
    FROM stage_objects
)
SELECT partition_id, dataset, country, folder, count(parent) AS leftover_objects,
       dataset NOT IN (
           SELECT segments[2] FROM objects WHERE is_data AND segments[1] = 'gold' AND len(segments) > 1
       ) AS dataset_gone
FROM catalog_partitions LEFT JOIN objects ON parent = regexp_replace(folder, '/$', '')
GROUP BY partition_id, dataset, country, folder
HAVING count(*) FILTER (is_data) = 0
