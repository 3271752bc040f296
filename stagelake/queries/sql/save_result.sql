SELECT order_id, count(*) AS line_count, min(order_date) AS first_order_date, min(item_type) AS first_item,
       CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit
FROM silver
GROUP BY order_id
