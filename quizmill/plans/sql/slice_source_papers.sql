-- The pages of each slice, by its last manifest entry.
SELECT slice_id, row_number() OVER (PARTITION BY slice_id ORDER BY page_no)::INTEGER AS slice_page_no,
       source_id, page_no, text
FROM (SELECT * FROM slice_manifest QUALIFY entry_id = max(entry_id) OVER (PARTITION BY slice_id)) m
JOIN (SELECT DISTINCT * FROM source_pages) p USING (source_id)
WHERE page_no BETWEEN start_page AND end_page
