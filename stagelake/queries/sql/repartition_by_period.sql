SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS row_count, count(DISTINCT country) AS country_count,
       CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit
FROM silver
GROUP BY ALL
