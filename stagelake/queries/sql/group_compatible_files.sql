WITH RECURSIVE files AS (
    SELECT file_id, list_sort(list_distinct(names)) AS layout FROM csv_headers
), layouts AS (
    SELECT layout, min(file_id) AS id FROM files GROUP BY layout
), links AS (
    SELECT a.id AS source, b.id AS target
    FROM layouts AS a JOIN layouts AS b
      ON 10 * len(list_intersect(a.layout, b.layout)) >= 7 * len(list_distinct(a.layout || b.layout))
), reached AS (
    SELECT source, target FROM links
    UNION
    SELECT reached.source, links.target FROM reached JOIN links ON reached.target = links.source
), grouped AS (
    SELECT file_id, layout, min(target) AS group_id
    FROM files JOIN layouts USING (layout) JOIN reached ON source = id
    GROUP BY ALL
), sizes AS (
    SELECT group_id, count(*) AS file_count, count(DISTINCT layout) AS layout_count,
           CAST(len(list_distinct(flatten(list(layout)))) AS INTEGER) AS column_count
    FROM grouped
    GROUP BY group_id
)
SELECT file_id, sizes.* FROM grouped JOIN sizes USING (group_id)
