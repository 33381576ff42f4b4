-- Per source: its pages and slices, and those that are unused, shared or empty.
WITH entries AS (
    SELECT * FROM slice_manifest QUALIFY entry_id = max(entry_id) OVER (PARTITION BY slice_id)
), sheets AS (
    SELECT DISTINCT * FROM source_pages
), items AS (
    SELECT source_id, true AS is_page, coalesce(text, '') = '' AS blank,
           (SELECT count(*) FROM entries e
            WHERE e.source_id = p.source_id AND page_no BETWEEN start_page AND end_page) AS uses
    FROM sheets p
    UNION ALL
    SELECT source_id, false, false,
           (SELECT count(*) FROM sheets p
            WHERE e.source_id = p.source_id AND page_no BETWEEN start_page AND end_page)
    FROM entries e
)
SELECT source_id, count(*) FILTER (is_page) AS pages, count(*) FILTER (NOT is_page) AS slices,
       count(*) FILTER (NOT is_page AND uses = 0) AS empty_slices,
       count(*) FILTER (is_page AND uses = 0) AS unused_pages,
       count(*) FILTER (is_page AND uses > 1) AS shared_pages,
       count(*) FILTER (blank) AS textless_pages
FROM items
GROUP BY source_id
