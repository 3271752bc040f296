WITH objects AS (
    SELECT size_bytes, string_split(object_path, '/') AS segments,
           size_bytes > 0 AND NOT regexp_matches(object_path, '(^|/)[_.]') AS is_data
    FROM stage_objects
)
SELECT segments[1] AS stage, segments[2] AS dataset,
       count(*) FILTER (is_data) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (is_data), 0) AS BIGINT) AS data_bytes,
       count(*) FILTER (is_data AND size_bytes < 10000000) AS small_files,
       count(*) FILTER (NOT is_data) AS other_objects,
       CAST(coalesce(sum(size_bytes) FILTER (NOT is_data), 0) AS BIGINT) AS other_bytes,
       bool_or(segments[3:] = ['_SUCCESS']) AS has_success,
       bool_or(list_contains(segments, '_temporary')) AS has_leftovers
FROM objects
WHERE len(segments) >= 3
GROUP BY ALL
