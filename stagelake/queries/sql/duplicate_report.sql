SELECT * EXCLUDE (raw), count(*) AS copies,
       count(DISTINCT [coalesce(text, '') FOR text IN [
           raw.order_date, raw.ship_date, raw.units_sold, raw.unit_price, raw.unit_cost,
           raw.total_revenue, raw.total_cost, raw.total_profit
       ]]) AS spellings
FROM typed_sales
GROUP BY ALL
HAVING count(*) > 1
