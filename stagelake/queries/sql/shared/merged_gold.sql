SELECT *, CAST(NULL AS BIGINT) AS update_id FROM silver ANTI JOIN current_lines USING (order_id, item_type)
UNION ALL
SELECT * EXCLUDE (deliveries) FROM current_lines
