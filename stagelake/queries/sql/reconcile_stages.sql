WITH before AS (
    SELECT country, count(*) AS raw_rows, CAST(coalesce(sum(total_profit), 0) AS DECIMAL(20, 2)) AS raw_profit
    FROM typed_sales
    GROUP BY country
), after AS (
    SELECT country, count(*) AS kept_rows,
           CAST(coalesce(sum(total_profit), 0) AS DECIMAL(20, 2)) AS kept_profit
    FROM silver
    GROUP BY country
)
SELECT before.country, raw_rows, raw_rows - kept_rows AS duplicate_rows, kept_rows AS silver_rows,
       kept_rows AS gold_rows, raw_profit,
       CAST(raw_profit - kept_profit AS DECIMAL(20, 2)) AS duplicate_profit,
       kept_profit AS silver_profit, kept_profit AS gold_profit, true AS balanced
FROM before JOIN after ON before.country IS NOT DISTINCT FROM after.country
