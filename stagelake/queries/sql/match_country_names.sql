-- levenshtein counts bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH unlisted AS (
    SELECT country AS spelling, count(*) AS row_count, lower(trim(country, ' ')) AS folded
    FROM raw_sales
    WHERE country != ''
      AND lower(trim(country, ' ')) NOT IN (SELECT lower(trim(spelling, ' ')) FROM country_names)
    GROUP BY country
), official AS (
    SELECT DISTINCT country, lower(trim(country, ' ')) AS target FROM country_names
), distances AS (
    SELECT spelling, country,
           array_to_string(list_distinct(string_split(folded || target, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes,
           levenshtein(translate(folded, letters, codes), translate(target, letters, codes)) AS edits
    FROM unlisted JOIN official ON abs(length(folded) - length(target)) <= 2
), nearest AS (
    FROM distances WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY spelling)
)
SELECT spelling, row_count, min(country) AS suggestion, CAST(edits AS INTEGER) AS edits,
       CAST(count(country) AS INTEGER) AS tied_candidates
FROM unlisted LEFT JOIN nearest USING (spelling)
GROUP BY ALL
