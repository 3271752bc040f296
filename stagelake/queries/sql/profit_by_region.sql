SELECT region, CAST(round(sum(total_profit) * 0.000000001) AS INTEGER) AS profit_billions
FROM silver
GROUP BY region
ORDER BY profit_billions DESC, region
