SELECT country, item_type, count(*) AS line_count, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit
FROM silver
WHERE country IN ('Valdravia', 'Isle d''Orvane') AND year(order_date) = 2023
GROUP BY ALL
