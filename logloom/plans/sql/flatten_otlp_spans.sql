-- One row per span of each distinct, readable trace batch.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM payloads WHERE content_type = 'otlp-traces+json'),
v AS (
    SELECT payload_id, json_transform(body, '{"resourceSpans": [{"resource": {"attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}]},
        "scopeSpans": [{"spans": [{"traceId": "VARCHAR", "spanId": "VARCHAR", "parentSpanId": "VARCHAR", "name": "VARCHAR",
        "startTimeUnixNano": "VARCHAR", "endTimeUnixNano": "VARCHAR",
        "attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}], "status": {"code": "INTEGER"}}]}]}]}') AS d
    FROM p WHERE json_valid(body)
),
rs AS (SELECT payload_id, unnest(d.resourceSpans) AS rs FROM v),
ss AS (SELECT payload_id, rs.resource.attributes AS ra, unnest(rs.scopeSpans) AS ss FROM rs),
s AS (SELECT payload_id, ra, unnest(ss.spans) AS s FROM ss)
SELECT payload_id, s.traceId AS trace_id, s.spanId AS span_id, s.parentSpanId AS parent_span_id,
       list_filter(ra, lambda a: a.key = 'service.name' AND a.value.stringValue IS NOT NULL)[-1].value.stringValue AS service_name,
       s.name AS name, make_timestamp(TRY_CAST(s.startTimeUnixNano AS BIGINT) // 1000) AS ts,
       TRY_CAST(s.endTimeUnixNano AS BIGINT) - TRY_CAST(s.startTimeUnixNano AS BIGINT) AS duration_nano,
       coalesce(s.status.code = 2, false) AS has_error,
       map_from_entries(list_transform(list_filter(coalesce(s.attributes, []), lambda a: a.key IS NOT NULL AND a.value.stringValue IS NOT NULL),
                                       lambda a: {'key': a.key, 'value': a.value.stringValue})) AS attributes
FROM s
