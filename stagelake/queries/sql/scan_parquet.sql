SELECT update_id, received_at, order_id, item_type FROM sales_updates
