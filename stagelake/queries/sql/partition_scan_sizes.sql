WITH folders AS (
    SELECT segments[2] AS dataset, sum(size_bytes) AS bytes
    FROM stored_files
    WHERE len(segments) = 4 AND segments[1] = 'gold' AND starts_with(segments[3], 'country=')
    GROUP BY segments[2], segments[3]
)
SELECT dataset, count(*) AS partition_count,
       CAST(sum(bytes) AS BIGINT) AS table_bytes,
       CAST(max(bytes) AS BIGINT) AS largest_partition_bytes,
       1 - sum(greatest(bytes, 10000000)) / count(*) / greatest(sum(bytes), 10000000) AS saved_share
FROM folders
GROUP BY dataset
