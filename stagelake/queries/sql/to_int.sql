SELECT raw.units_sold AS units_text, count(*) AS occurrences, units_sold AS units
FROM typed_sales
WHERE raw.units_sold != ''
GROUP BY ALL
