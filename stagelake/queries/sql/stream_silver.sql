SELECT DISTINCT * EXCLUDE (update_id, sent_at, received_at, raw) FROM typed_updates
