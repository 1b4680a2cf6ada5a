-- Landed line files with their stem, compression and snapshot folder.
SELECT source_file,
       regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.jsonl(\.gz)?$', '') AS source_stem,
       ends_with(source_file, '.jsonl.gz') AS compressed,
       coalesce(nullif(regexp_extract(source_file, '/batch/([^/]*)', 1), ''), '2025-08-13') AS snapshot_date,
       CAST(count(*) AS BIGINT) AS lines
FROM landing_lines
WHERE ends_with(source_file, '.jsonl') OR ends_with(source_file, '.jsonl.gz')
GROUP BY source_file
