SELECT date_text, count(*) AS occurrences, parsed_date
FROM (
    SELECT unnest([raw.order_date, raw.ship_date]) AS date_text,
           unnest([order_date, ship_date]) AS parsed_date
    FROM typed_sales
)
WHERE date_text != ''
GROUP BY ALL
