WITH written AS (
    SELECT segments[2] AS dataset,
           max(modified_at) FILTER (segments[1] = 'raw') AS raw_at,
           max(modified_at) FILTER (segments[1] = 'silver') AS silver_at,
           max(modified_at) FILTER (segments[1] = 'gold') AS gold_at
    FROM stored_files
    WHERE len(segments) >= 3 AND segments[1] IN ('raw', 'silver', 'gold')
    GROUP BY ALL
)
SELECT *,
       CASE WHEN raw_at > coalesce(silver_at, '-infinity') THEN 'silver'
            WHEN silver_at > coalesce(gold_at, '-infinity') THEN 'gold' END AS rerun_from
FROM written
