WITH outcomes AS (
    SELECT ship_date >= order_date AS ship_after_order,
           units_sold > 0 AS units_positive,
           abs(total_revenue - CAST(units_sold AS DECIMAL(20, 0)) * unit_price) <= 0.01 AS revenue_matches,
           abs(total_cost - CAST(units_sold AS DECIMAL(20, 0)) * unit_cost) <= 0.01 AS cost_matches,
           abs(total_profit - (total_revenue - total_cost)) <= 0.01 AS profit_matches,
           CASE WHEN country IS NOT NULL
                THEN country IN (SELECT country FROM country_names) END AS country_known,
           CASE WHEN region IS NOT NULL AND country IN (SELECT country FROM country_names) THEN EXISTS (
               FROM country_names AS listed
               WHERE listed.country = silver.country AND listed.region = silver.region
           ) END AS region_matches
    FROM silver
)
SELECT rule_name, count(holds) AS checked_rows, count(*) FILTER (NOT holds) AS failed_rows,
       failed_rows * 100 <= checked_rows AS passed
FROM outcomes UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(*)))
GROUP BY rule_name
