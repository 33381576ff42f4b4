-- The output stems that several admitted uploads share.
SELECT coalesce(nullif(regexp_replace(name[:-5], '[^\p{L}\p{N}_-]', '', 'g'), ''), 'output') AS stem,
       count(*) AS files, count(DISTINCT content) AS contents,
       last(path ORDER BY modified_at, path) AS latest_path
FROM (SELECT *, string_split(path, '/')[-1] AS name FROM source_files)
WHERE lower(name) LIKE '_%.pdf' AND length <= 52428800
GROUP BY 1
HAVING count(*) > 1
