SELECT amount_text, count(*) AS occurrences, amount
FROM (
    SELECT unnest([raw.unit_price, raw.unit_cost,
                   raw.total_revenue, raw.total_cost, raw.total_profit]) AS amount_text,
           unnest([unit_price, unit_cost, total_revenue, total_cost, total_profit]) AS amount
    FROM typed_sales
)
WHERE amount_text != ''
GROUP BY ALL
