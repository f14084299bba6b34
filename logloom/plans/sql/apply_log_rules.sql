-- Owner of every record, and request id and duration of function reports, merged into the attributes.
WITH r AS (
    SELECT record_id, coalesce(attributes, MAP {}::MAP(VARCHAR, VARCHAR)) AS a, resource,
           CASE WHEN regexp_matches(body, '^REPORT ') AND regexp_matches(body, 'RequestId: ([0-9a-f]+) Duration: (\d+\.\d+) ms')
                THEN regexp_extract(body, 'RequestId: ([0-9a-f]+) Duration: (\d+\.\d+) ms', ['request_id', 'duration_ms']) END AS f
    FROM log_records
),
n AS (
    SELECT record_id, a, [{'key': 'request_id', 'value': f.request_id}, {'key': 'duration_ms', 'value': f.duration_ms},
                          {'key': 'owner', 'value': coalesce(resource['k8s.deployment.name'], resource['k8s.namespace.name'])}] AS new
    FROM r
),
k AS (SELECT record_id, a, list_filter(new, lambda x: x.value IS NOT NULL) AS new FROM n)
SELECT record_id,
       map_from_entries(list_concat(list_filter(map_entries(a), lambda x: NOT list_contains(list_transform(new, lambda y: y.key), x.key)),
                                    list_transform(new, lambda x: (x.key, x.value)))) AS attributes
FROM k
