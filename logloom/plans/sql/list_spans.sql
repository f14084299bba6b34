-- The 100 most recent web-api spans.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE service_name = 'web-api')
SELECT ts, span_id, trace_id, name, attributes['http.route'] AS route, attributes['http.status_code'] AS status_code,
       duration_nano, has_error
FROM s ORDER BY ts DESC, span_id ASC LIMIT 100
