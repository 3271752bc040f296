WITH entries AS (
    SELECT *, row(region, country, item_type, order_priority, order_date, order_id, ship_date, units_sold,
                  unit_price, unit_cost, total_revenue, total_cost, total_profit) AS content
    FROM (FROM silver UNION ALL BY NAME FROM typed_updates WHERE order_id IS NOT NULL AND item_type IS NOT NULL)
), changes AS (
    FROM entries
    WINDOW so_far AS (PARTITION BY order_id, item_type ORDER BY sent_at NULLS FIRST, update_id NULLS FIRST)
    QUALIFY update_id IS NULL
         OR content IS DISTINCT FROM lag(content) OVER so_far
         OR count(update_id) OVER so_far = 1 AND count(*) OVER so_far > 2
), versions AS (
    SELECT *, count(update_id) OVER so_far AS version
    FROM changes
    WINDOW so_far AS (PARTITION BY order_id, item_type ORDER BY sent_at NULLS FIRST, update_id NULLS FIRST)
), ends AS (
    SELECT order_id, item_type, version - 1 AS version, sent_at AS valid_to, false AS is_current FROM versions
)
SELECT region, country, item_type, order_priority, order_date, order_id, ship_date, units_sold,
       unit_price, unit_cost, total_revenue, total_cost, total_profit,
       CAST(version AS int) AS version, update_id, sent_at AS valid_from, valid_to,
       coalesce(is_current, true) AS is_current
FROM versions LEFT JOIN ends USING (order_id, item_type, version)
