SELECT row_number() OVER (
           ORDER BY region, total_profit DESC, country, item_type, order_priority, order_date, order_id,
                    ship_date, units_sold, unit_price, unit_cost, total_revenue, total_cost
       ) AS position, *
FROM silver
