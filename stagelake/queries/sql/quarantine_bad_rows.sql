SELECT raw.*,
       concat_ws(',',
           CASE WHEN country IS NULL THEN 'country' END,
           CASE WHEN order_date IS NULL AND raw.order_date != '' THEN 'order_date' END,
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN ship_date IS NULL AND raw.ship_date != '' THEN 'ship_date' END,
           CASE WHEN units_sold IS NULL AND raw.units_sold != '' THEN 'units_sold' END,
           CASE WHEN unit_price IS NULL AND raw.unit_price != '' THEN 'unit_price' END,
           CASE WHEN unit_cost IS NULL AND raw.unit_cost != '' THEN 'unit_cost' END,
           CASE WHEN total_revenue IS NULL AND raw.total_revenue != '' THEN 'total_revenue' END,
           CASE WHEN total_cost IS NULL AND raw.total_cost != '' THEN 'total_cost' END,
           CASE WHEN total_profit IS NULL AND raw.total_profit != '' THEN 'total_profit' END
       ) AS bad_columns
FROM typed_sales
WHERE bad_columns != ''
