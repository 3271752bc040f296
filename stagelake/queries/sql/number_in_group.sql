WITH order_profits AS (
    SELECT country, order_id, CAST(sum(total_profit) AS DECIMAL(20, 2)) AS order_profit
    FROM silver
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER by_profit AS n,
       CAST(sum(coalesce(order_profit, 0)) OVER by_profit AS DECIMAL(30, 2)) AS running_profit
FROM order_profits
WINDOW by_profit AS (PARTITION BY country ORDER BY order_profit DESC, order_id)
