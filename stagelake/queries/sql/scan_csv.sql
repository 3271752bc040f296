SELECT file_id,
       cells['region'] AS region,
       cells['country'] AS country,
       cells['item_type'] AS item_type,
       cells['order_priority'] AS order_priority,
       cells['order_date'] AS order_date,
       cells['order_id'] AS order_id,
       cells['ship_date'] AS ship_date,
       cells['units_sold'] AS units_sold,
       cells['unit_price'] AS unit_price,
       cells['unit_cost'] AS unit_cost,
       cells['total_revenue'] AS total_revenue,
       cells['total_cost'] AS total_cost,
       cells['total_profit'] AS total_profit
FROM csv_cells
