WITH profiles AS (
    SELECT {
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'min_value': CAST(min(COLUMNS(*)) AS VARCHAR),
        'max_value': CAST(max(COLUMNS(*)) AS VARCHAR),
        'max_length': max(CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR'
                               THEN length(COLUMNS(*)::VARCHAR)::INTEGER END)
    }
    FROM silver
)
SELECT column_name, profile.* FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
