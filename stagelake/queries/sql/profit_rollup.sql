SELECT CAST(3 - bit_count(grouping(region, country, item_type)) AS INTEGER) AS depth,
       region, country, item_type,
       count(*) AS line_count,
       CAST(sum(total_revenue) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(total_profit) AS DECIMAL(20, 2)) AS total_profit,
       CAST(round(sum(total_profit) * 0.000001) AS BIGINT) AS profit_millions,
       CAST(trunc(sum(total_profit) * 0.000001) AS BIGINT) AS profit_millions_cut
FROM silver
GROUP BY ROLLUP (region, country, item_type)
HAVING count(*) > 0
