SELECT * FROM silver WHERE total_profit < 0
