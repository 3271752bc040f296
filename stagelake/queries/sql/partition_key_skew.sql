WITH sizes AS (
    SELECT 'country' AS candidate, count(*) AS size FROM silver GROUP BY country
    UNION ALL SELECT 'region', count(*) FROM silver GROUP BY region
    UNION ALL SELECT 'item_type', count(*) FROM silver GROUP BY item_type
    UNION ALL SELECT 'order_year', count(*) FROM silver GROUP BY year(order_date)
    UNION ALL SELECT 'country,order_year', count(*) FROM silver GROUP BY country, year(order_date)
)
SELECT candidate, count(*) AS partition_count, min(size) AS smallest_rows,
       list_sort(list(size))[(count(*) + 1) // 2] AS median_rows, max(size) AS largest_rows,
       max(size) / sum(size) AS largest_share
FROM sizes
GROUP BY candidate
