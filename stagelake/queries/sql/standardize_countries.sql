WITH official AS (
    SELECT lower(trim(spelling, ' ')) AS folded,
           arg_min(country, spelling) AS name, arg_min(region, spelling) AS area
    FROM country_names
    GROUP BY ALL
)
SELECT DISTINCT silver.* REPLACE (coalesce(area, region) AS region, coalesce(name, country) AS country)
FROM silver LEFT JOIN official ON lower(trim(country, ' ')) = folded
