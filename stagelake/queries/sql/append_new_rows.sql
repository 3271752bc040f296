WITH loads AS (
    SELECT *, 0 AS batch FROM silver
    UNION ALL
    SELECT * EXCLUDE (update_id, sent_at, received_at, raw),
           CASE WHEN received_at < TIMESTAMP '2025-02-15' THEN 1 ELSE 2 END
    FROM typed_updates
)
SELECT * EXCLUDE (batch), min(batch) AS first_batch FROM loads GROUP BY ALL
