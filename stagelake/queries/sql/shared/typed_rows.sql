-- The rows of both sales tables in their types. raw keeps the original texts.
WITH texts AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (update_id, sent_at, received_at))) AS raw
    FROM (FROM raw_sales UNION ALL BY NAME FROM sales_updates)
)
SELECT update_id, sent_at, received_at, raw,
       nullif(COLUMNS(['region', 'country', 'item_type', 'order_priority', 'order_id']), ''),
       CAST(try_strptime(nullif(regexp_extract(regexp_replace(COLUMNS('_date$'), '/0000$', ''),
                                               '^\d{1,2}/\d{1,2}/\d{4}$'), ''), '%m/%d/%Y') AS DATE),
       CASE WHEN regexp_full_match(units_sold, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d*)[[:space:]]*')
            THEN TRY_CAST(regexp_replace(units_sold, '(\d*)\.\d*', '0\1') AS INTEGER) END AS units_sold,
       TRY_CAST(regexp_extract(COLUMNS('^(unit|total)_'),
                               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1)
                AS DECIMAL(10, 2))
FROM texts
