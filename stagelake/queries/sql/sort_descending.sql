SELECT order_id, CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit
FROM silver
GROUP BY ALL
ORDER BY total_profit DESC, order_id
