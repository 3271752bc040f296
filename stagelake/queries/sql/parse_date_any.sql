WITH texts AS (
    SELECT date_text, count(*) AS occurrences
    FROM (SELECT unnest([order_date, ship_date]) AS date_text FROM raw_sales)
    WHERE date_text != ''
    GROUP BY ALL
), tried AS (
    SELECT *, [
        CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
             THEN try_strptime(date_text, '%m/%d/%Y') END,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d')
             THEN try_strptime(date_text, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(date_text, '\d\d\.\d\d\.\d{4}')
             THEN try_strptime(date_text, '%d.%m.%Y') END,
        CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
             THEN try_strptime(date_text, '%d/%m/%Y') END
    ] AS readings, list_position([year(reading) > 0 FOR reading IN readings], true) AS format_number
    FROM texts
)
SELECT date_text, CAST(readings[format_number] AS DATE) AS parsed_date, format_number, occurrences FROM tried
