-- Worker failures by error type, file and function of the innermost frame of the last traceback.
WITH d AS (
    SELECT any_value(record_id), ts, observed_ts, source_id, seq, severity, body, list_sort(map_entries(attributes)) AS a,
           list_sort(map_entries(resource)) AS r, any_value(resource) AS resource
    FROM log_records WHERE contains(resource['k8s.deployment.name'], 'worker')
    GROUP BY ts, observed_ts, source_id, seq, severity, body, a, r
),
l AS (SELECT ts, resource['k8s.pod.name'] AS pod, string_split(body, chr(10)) AS lines FROM d),
p AS (
    SELECT ts, pod, lines, list_max(list_filter(generate_series(1, len(lines)), lambda i: lines[i] = 'Traceback (most recent call last):')) AS last FROM l
),
t AS (SELECT ts, pod, lines[last + 1:] AS rest FROM p WHERE last IS NOT NULL),
f AS (
    SELECT ts, pod, list_filter(rest, lambda x: regexp_matches(x, '^\s+File "[^"]*", line \d+, in '))[-1] AS frame,
           list_filter(rest, lambda x: x <> '' AND x[1] <> ' ')[1] AS error
    FROM t
),
g AS (
    SELECT ts, pod, string_split(error, ':')[1] AS error_type,
           CASE WHEN frame IS NOT NULL THEN regexp_extract(frame, 'File "([^"]*)"', 1) END AS file,
           CASE WHEN frame IS NOT NULL THEN regexp_extract(frame, ', line \d+, in (.*)$', 1) END AS function
    FROM f
)
SELECT error_type, file, function, count(*) AS errors, count(DISTINCT pod) AS pods, min(ts) AS first_seen, max(ts) AS last_seen
FROM g GROUP BY ALL
