SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(row_number() OVER (
           PARTITION BY country, year(order_date)
           ORDER BY total_profit DESC, region, item_type, order_priority, order_date, order_id, ship_date,
                    units_sold, unit_price, unit_cost, total_revenue, total_cost
       ) AS INTEGER) AS n
FROM silver
WHERE order_date IS NOT NULL AND total_profit IS NOT NULL
QUALIFY n <= 3
