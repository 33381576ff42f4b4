-- Why an upload would be refused, and the name of its output.
SELECT path, length,
       CASE WHEN NOT is_pdf THEN 'bad_extension' WHEN length > 52428800 THEN 'too_large' END
           AS reject_reason,
       if(is_pdf, coalesce(nullif(regexp_replace(name[:-5], '[^\p{L}\p{N}_-]', '', 'g'), ''),
                           'output'), NULL) AS stem
FROM (SELECT *, string_split(path, '/')[-1] AS name, regexp_matches(name, '(?is).\.pdf$') AS is_pdf
      FROM source_files)
