-- State-report rejects of one facility on two or more snapshots.
SELECT facility_id, CAST(count(DISTINCT snapshot_date) AS BIGINT) AS snapshots,
       CAST(count(DISTINCT run_ts) AS BIGINT) AS runs,
       min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       list_sort(array_agg(DISTINCT reject_reason)) AS reasons
FROM state_rejects
WHERE facility_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY facility_id HAVING count(DISTINCT snapshot_date) >= 2
