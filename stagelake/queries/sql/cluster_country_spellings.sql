-- levenshtein counts bytes, so each pair is first rewritten in a one-byte alphabet of its own.
WITH RECURSIVE spellings AS (
    SELECT country AS spelling, count(*) AS row_count, lower(trim(country, ' ')) AS folded
    FROM raw_sales
    WHERE country != ''
    GROUP BY country
), distances AS (
    SELECT a.spelling AS source, b.spelling AS target,
           array_to_string(list_distinct(string_split(a.folded || b.folded, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes,
           levenshtein(translate(a.folded, letters, codes), translate(b.folded, letters, codes)) AS edits
    FROM spellings AS a JOIN spellings AS b
      ON a.folded = b.folded OR least(length(a.folded), length(b.folded)) >= 5
), links AS (
    SELECT source, target FROM distances WHERE edits <= 1
), reached AS (
    SELECT source, target FROM links
    UNION
    SELECT reached.source, links.target FROM reached JOIN links ON reached.target = links.source
)
SELECT own.spelling, own.row_count,
       first(other.spelling ORDER BY other.row_count DESC, other.spelling) AS cluster_name,
       count(*) AS cluster_size
FROM spellings AS own JOIN reached ON own.spelling = source JOIN spellings AS other ON other.spelling = target
GROUP BY own.spelling, own.row_count
