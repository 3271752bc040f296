-- The winning update of each order line.
SELECT * EXCLUDE (sent_at, received_at, raw), count(*) OVER (PARTITION BY order_id, item_type) AS deliveries
FROM typed_updates
WHERE order_id IS NOT NULL AND item_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, item_type
                           ORDER BY sent_at DESC NULLS LAST, update_id DESC) = 1
