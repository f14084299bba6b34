-- Slow failed API spans and workload logs that mention a timeout, with chosen fields.
WITH s AS (
    SELECT 'span' AS signal, span_id AS id, ts, service_name, has_error, duration_nano, attributes AS a, resource AS r, NULL AS body
    FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1
),
l AS (SELECT 'log' AS signal, record_id::VARCHAR AS id, ts, NULL AS duration_nano, attributes AS a, resource AS r, body FROM log_records),
m AS (
    SELECT signal, id, ts, duration_nano, a, r, body FROM s WHERE service_name = 'web-api' AND has_error AND duration_nano > 100000000
    UNION ALL
    SELECT signal, id, ts, duration_nano, a, r, body FROM l
    WHERE coalesce(a['k8s.deployment.name'], r['k8s.deployment.name']) IS NOT NULL AND contains(body, 'timeout')
),
f AS (
    SELECT signal, id, ts, [
        {'key': 'http.route', 'value': coalesce(a['http.route'], r['http.route'])},
        {'key': 'http.status_code', 'value': coalesce(a['http.status_code'], r['http.status_code'])},
        {'key': 'duration_nano', 'value': coalesce(duration_nano::VARCHAR, a['duration_nano'], r['duration_nano'])},
        {'key': 'k8s.pod.name', 'value': coalesce(a['k8s.pod.name'], r['k8s.pod.name'])},
        {'key': 'body', 'value': coalesce(body, a['body'], r['body'])}] AS fields
    FROM m WHERE ts >= TIMESTAMP '2026-03-02 19:30:00' AND ts < TIMESTAMP '2026-03-08 00:00:00'
)
SELECT signal, id, ts, map_from_entries(list_transform(list_filter(fields, lambda x: x.value IS NOT NULL), lambda x: (x.key, x.value))) AS fields FROM f
