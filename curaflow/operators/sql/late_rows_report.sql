-- Bronze rows whose record date differs from their date folder.
WITH b AS (
  SELECT regexp_extract(source_file, '(^|/)bronze/batch/([^/]*)/', 2) AS seg, snapshot_date,
         upper(trim(facility_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS fid
  FROM facility_records
), d AS (
  SELECT CASE WHEN regexp_full_match(seg, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(seg, '%Y-%m-%d') AS DATE) END AS folder_date, snapshot_date, fid
  FROM b
)
SELECT folder_date, snapshot_date, CAST(folder_date - snapshot_date AS BIGINT) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT fid) AS BIGINT) AS facilities
FROM d
WHERE folder_date IS NOT NULL AND snapshot_date IS NOT NULL AND folder_date <> snapshot_date
GROUP BY folder_date, snapshot_date
