SELECT region, country, item_type, order_priority, order_date, order_id, ship_date,
       units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit,
       update_id, sent_at, received_at, raw
FROM typed_rows
WHERE update_id IS NOT NULL
