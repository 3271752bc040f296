SELECT order_id,
       CAST(round(sum(total_profit) * 0.001) AS BIGINT) AS profit_thousands,
       CAST(trunc(sum(total_profit) * 0.001) AS BIGINT) AS profit_thousands_cut
FROM silver
GROUP BY ALL
