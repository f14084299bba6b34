-- Spans stored once each with their UTC date.
SELECT DISTINCT ON (span_id) span_id, trace_id, parent_span_id, ts, CAST(ts AS DATE) AS date, service_name, name, kind,
       duration_nano, has_error, attributes, resource
FROM spans
