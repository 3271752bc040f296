SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY units_sold DESC, item_type) AS INTEGER) AS n
FROM (SELECT country, item_type, CAST(sum(units_sold) AS BIGINT) AS units_sold FROM silver GROUP BY ALL)
QUALIFY n <= 3
