SELECT country, count(*) AS row_count, CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit
FROM silver
GROUP BY ALL
