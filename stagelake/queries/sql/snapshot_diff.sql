WITH updated AS (
    SELECT * EXCLUDE (update_id) FROM merged_gold
), fates AS (
    SELECT *, 'added' AS fate FROM (FROM updated EXCEPT FROM silver)
    UNION ALL SELECT *, 'removed' FROM (FROM silver EXCEPT FROM updated)
    UNION ALL SELECT *, 'kept' FROM (FROM silver INTERSECT FROM updated)
)
SELECT country, CAST(year(order_date) AS INTEGER) AS order_year,
       count(*) FILTER (fate = 'added') AS added_rows, count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       CAST(coalesce(sum(total_profit) FILTER (fate != 'added'), 0) AS DECIMAL(20, 2)) AS old_profit,
       CAST(coalesce(sum(total_profit) FILTER (fate != 'removed'), 0) AS DECIMAL(20, 2)) AS new_profit
FROM fates
GROUP BY country, order_year
HAVING added_rows + removed_rows > 0
