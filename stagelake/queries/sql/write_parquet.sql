SELECT update_id, sent_at, received_at, * EXCLUDE (update_id, sent_at, received_at, raw) FROM typed_updates
