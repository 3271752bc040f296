SELECT region, count(*) AS line_count, CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit,
       CAST(round(sum(total_profit) * 0.000000001) AS INTEGER) AS profit_billions
FROM silver
GROUP BY region
