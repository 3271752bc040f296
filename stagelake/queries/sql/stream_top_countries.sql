WITH totals AS (
    SELECT region, country, CAST(round(sum(total_profit) * 0.000001) AS INTEGER) AS profit_millions
    FROM current_lines
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY profit_millions DESC, country) AS INTEGER) AS n
FROM totals
QUALIFY n <= 3
