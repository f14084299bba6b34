-- Request time (ms), full path and endpoint found anywhere in admin log bodies.
SELECT record_id,
       CASE WHEN regexp_matches(body, 'time_taken: (\d+(?:\.\d+)?)ms')
            THEN regexp_extract(body, 'time_taken: (\d+(?:\.\d+)?)ms', 1)::DOUBLE END AS time_taken,
       CASE WHEN regexp_matches(body, 'full_path: ''([^'']*)''') THEN regexp_extract(body, 'full_path: ''([^'']*)''', 1) END AS full_path,
       CASE WHEN regexp_matches(body, 'endpoint: ''([^'']*)''') THEN regexp_extract(body, 'endpoint: ''([^'']*)''', 1) END AS endpoint
FROM log_records WHERE resource['k8s.deployment.name'] = 'web-admin'
