WITH delays AS (
    SELECT region, order_priority, ship_date - order_date AS delay,
           CASE WHEN delay BETWEEN 0 AND 365 THEN CAST(delay AS INTEGER) END AS days
    FROM silver
)
SELECT region, order_priority, count(*) - count(delay) AS undated_lines,
       count(delay) - count(days) AS implausible_lines, count(days) AS timed_lines, avg(days) AS mean_days,
       list_sort(list(days))[(count(days) * 50 + 99) // 100] AS median_days,
       list_sort(list(days))[(count(days) * 95 + 99) // 100] AS p95_days
FROM delays
GROUP BY region, order_priority
