-- Non-NULL bronze snapshot dates absent from the curated table, with row and file counts.
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM facility_records
WHERE snapshot_date IS NOT NULL
  AND snapshot_date NOT IN (SELECT snapshot_date FROM curated_metrics WHERE snapshot_date IS NOT NULL)
GROUP BY snapshot_date
