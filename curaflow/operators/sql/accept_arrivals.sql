-- Notifications that start a report run, one row per event id.
SELECT event_id, min(event_time) AS event_time, min(object_key) AS object_key,
       regexp_extract(min(object_key), '^bronze/batch/([^/]*)', 1) AS folder,
       CAST(count(*) AS BIGINT) AS deliveries
FROM file_arrivals
WHERE starts_with(event_name, 'ObjectCreated') AND starts_with(object_key, 'bronze/batch/')
  AND ends_with(object_key, '.jsonl')
GROUP BY event_id
