WITH cells (column_name, text, converted) AS (
    SELECT 'order_date', raw.order_date, order_date IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'ship_date', raw.ship_date, ship_date IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'units_sold', raw.units_sold, units_sold IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'unit_price', raw.unit_price, unit_price IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'unit_cost', raw.unit_cost, unit_cost IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'total_revenue', raw.total_revenue, total_revenue IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'total_cost', raw.total_cost, total_cost IS NOT NULL FROM typed_sales
    UNION ALL
    SELECT 'total_profit', raw.total_profit, total_profit IS NOT NULL FROM typed_sales
), top_losses AS (
    SELECT column_name, text AS top_lost_text, count(*) AS losses
    FROM cells
    WHERE text != '' AND NOT converted
    GROUP BY column_name, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text) = 1
)
SELECT column_name, count(*) FILTER (coalesce(text, '') = '') AS missing_count,
       count(*) FILTER (text != '' AND NOT converted) AS lost_count,
       count(*) FILTER (converted) AS converted_count,
       top_lost_text, coalesce(losses, 0) AS top_lost_count
FROM cells LEFT JOIN top_losses USING (column_name)
GROUP BY ALL
