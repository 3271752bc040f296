WITH priced AS (
    SELECT *, year(order_date) AS order_year FROM silver WHERE unit_price IS NOT NULL
), medians AS (
    SELECT item_type, order_year, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY item_type, order_year
    HAVING count(*) >= 5
)
SELECT priced.* EXCLUDE (order_year), median_price,
       CASE WHEN unit_price > 3 * median_price THEN 'high'
            WHEN 3 * unit_price < median_price THEN 'low' END AS direction
FROM priced JOIN medians USING (item_type, order_year)
WHERE median_price > 0 AND direction IS NOT NULL
