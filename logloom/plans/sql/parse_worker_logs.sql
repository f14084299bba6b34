-- Task-worker records: "[time: LEVEL/worker] message", message spanning lines.
WITH r AS (
    SELECT record_id, body,
           regexp_matches(body, '(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z') AS ok
    FROM log_records WHERE contains(resource['k8s.deployment.name'], 'worker')
)
SELECT record_id,
       CASE WHEN ok THEN regexp_extract(body, '(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z', 1) END AS timestamp,
       CASE WHEN ok THEN regexp_extract(body, '(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z', 2) END AS levelname,
       CASE WHEN ok THEN regexp_extract(body, '(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z', 3) END AS worker,
       CASE WHEN ok THEN regexp_extract(body, '(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z', 4) END AS message
FROM r
