WITH months AS (
    SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(coalesce(sum(total_profit), 0) AS DECIMAL(20, 2)) AS profit
    FROM silver
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT now.*,
       CAST(sum(now.profit) OVER (PARTITION BY now.country, year(now.order_month) ORDER BY now.order_month)
            AS DECIMAL(30, 2)) AS year_to_date,
       before.profit AS year_before,
       CAST(now.profit - before.profit AS DOUBLE) / nullif(CAST(abs(before.profit) AS DOUBLE), 0) AS growth
FROM months AS now LEFT JOIN months AS before
  ON now.country IS NOT DISTINCT FROM before.country
 AND before.order_month = now.order_month - INTERVAL 1 YEAR
