SELECT order_id, item_type, count(*) AS versions,
       concat_ws(',',
           CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
           CASE WHEN count(DISTINCT [country]) > 1 THEN 'country' END,
           CASE WHEN count(DISTINCT [order_priority]) > 1 THEN 'order_priority' END,
           CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END,
           CASE WHEN count(DISTINCT [ship_date]) > 1 THEN 'ship_date' END,
           CASE WHEN count(DISTINCT [units_sold]) > 1 THEN 'units_sold' END,
           CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END,
           CASE WHEN count(DISTINCT [unit_cost]) > 1 THEN 'unit_cost' END,
           CASE WHEN count(DISTINCT [total_revenue]) > 1 THEN 'total_revenue' END,
           CASE WHEN count(DISTINCT [total_cost]) > 1 THEN 'total_cost' END,
           CASE WHEN count(DISTINCT [total_profit]) > 1 THEN 'total_profit' END
       ) AS differing_columns,
       min(total_profit) AS min_profit, max(total_profit) AS max_profit,
       CAST(sum(total_profit) AS DECIMAL(20, 2)) AS counted_profit
FROM silver
WHERE order_id IS NOT NULL AND item_type IS NOT NULL
GROUP BY order_id, item_type
HAVING count(*) > 1
