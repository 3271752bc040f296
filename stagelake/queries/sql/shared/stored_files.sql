-- The objects that hold table data, with their paths cut into segments.
SELECT *, string_split(object_path, '/') AS segments
FROM stage_objects
WHERE size_bytes > 0 AND NOT regexp_matches(object_path, '(^|/)[_.]')
