-- One row per log record of each distinct, readable log batch.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM payloads WHERE content_type = 'otlp-logs+json'),
v AS (
    SELECT payload_id, json_transform(body, '{"resourceLogs": [{"resource": {"attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}]},
        "scopeLogs": [{"logRecords": [{"timeUnixNano": "VARCHAR", "severityText": "VARCHAR", "body": {"stringValue": "VARCHAR"},
        "attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}]}]}]}]}') AS d
    FROM p WHERE json_valid(body)
),
rl AS (SELECT payload_id, unnest(d.resourceLogs) AS rl FROM v),
sl AS (SELECT payload_id, rl.resource.attributes AS ra, unnest(rl.scopeLogs) AS sl FROM rl),
r AS (SELECT payload_id, ra, unnest(sl.logRecords) AS r FROM sl)
SELECT payload_id, make_timestamp(TRY_CAST(r.timeUnixNano AS BIGINT) // 1000) AS ts, r.severityText AS severity,
       r.body.stringValue AS body,
       map_from_entries(list_transform(list_filter(coalesce(r.attributes, []), lambda a: a.key IS NOT NULL AND a.value.stringValue IS NOT NULL),
                                       lambda a: {'key': a.key, 'value': a.value.stringValue})) AS attributes,
       map_from_entries(list_transform(list_filter(coalesce(ra, []), lambda a: a.key IS NOT NULL AND a.value.stringValue IS NOT NULL),
                                       lambda a: {'key': a.key, 'value': a.value.stringValue})) AS resource
FROM r
