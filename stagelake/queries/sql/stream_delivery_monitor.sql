WITH arrivals AS (
    SELECT CAST(sent_at AS DATE) AS sent_day,
           CAST(floor((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS BIGINT) AS lag_seconds,
           (order_date IS NULL AND raw.order_date != '')
           OR (ship_date IS NULL AND raw.ship_date != '')
           OR (units_sold IS NULL AND raw.units_sold != '')
           OR (unit_price IS NULL AND raw.unit_price != '')
           OR (unit_cost IS NULL AND raw.unit_cost != '')
           OR (total_revenue IS NULL AND raw.total_revenue != '')
           OR (total_cost IS NULL AND raw.total_cost != '')
           OR (total_profit IS NULL AND raw.total_profit != '') AS is_unreadable
    FROM typed_updates
)
SELECT sent_day, count(*) AS line_count, count(*) FILTER (lag_seconds > 3600) AS late_lines,
       max(lag_seconds) AS max_lag_seconds, count(*) FILTER (is_unreadable) AS unreadable_lines
FROM arrivals
GROUP BY sent_day
