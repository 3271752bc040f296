WITH runs AS (
    SELECT country, 1 AS run FROM silver
    UNION ALL
    SELECT country, 2
    FROM (SELECT DISTINCT * EXCLUDE (update_id, sent_at, received_at, raw) FROM typed_updates)
)
SELECT country, count(*) FILTER (run = 1) AS rows_before, count(*) FILTER (run = 2) AS silver_rows,
       count(*) FILTER (run = 2) AS gold_rows, bool_or(run = 2) AS has_folder
FROM runs
GROUP BY country
