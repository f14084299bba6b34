-- Every span, sample and log record of distinct, readable payloads, with the environment set to staging.
WITH p AS (
    SELECT DISTINCT ON (payload_id) payload_id, content_type, body FROM payloads
    WHERE content_type IN ('otlp-traces+json', 'otlp-metrics+json', 'otlp-logs+json')
),
g AS (
    SELECT payload_id, content_type, unnest(CASE content_type
        WHEN 'otlp-traces+json' THEN json_extract(body, '$.resourceSpans[*]')
        WHEN 'otlp-metrics+json' THEN json_extract(body, '$.resourceMetrics[*]')
        ELSE json_extract(body, '$.resourceLogs[*]') END) AS g
    FROM p WHERE json_valid(body)
),
a AS (
    SELECT payload_id, content_type, g, map_concat(map_from_entries(list_transform(
        list_filter(json_extract(g, '$.resource.attributes[*]'), lambda x: x->>'$.value.stringValue' IS NOT NULL),
        lambda x: {'key': x->>'$.key', 'value': x->>'$.value.stringValue'})), MAP {'deployment.environment': 'staging'}) AS resource
    FROM g
),
r AS (
    SELECT 'span' AS signal, payload_id, resource, s->>'$.startTimeUnixNano' AS t, s->>'$.name' AS name
    FROM (SELECT payload_id, resource, unnest(json_extract(g, '$.scopeSpans[*].spans[*]')) AS s FROM a WHERE content_type = 'otlp-traces+json')
    UNION ALL
    SELECT 'log', payload_id, resource, s->>'$.timeUnixNano', s->>'$.body.stringValue'
    FROM (SELECT payload_id, resource, unnest(json_extract(g, '$.scopeLogs[*].logRecords[*]')) AS s FROM a WHERE content_type = 'otlp-logs+json')
    UNION ALL
    SELECT 'metric', payload_id, resource, d->>'$.timeUnixNano', name
    FROM (
        SELECT payload_id, resource, m->>'$.name' || unnest(['', '.sum', '.count']) AS name,
               unnest([json_extract(m, '$.gauge.dataPoints[*]') || json_extract(m, '$.sum.dataPoints[*]'),
                       json_extract(m, '$.histogram.dataPoints[*]'), json_extract(m, '$.histogram.dataPoints[*]')]) AS ds
        FROM (SELECT payload_id, resource, unnest(json_extract(g, '$.scopeMetrics[*].metrics[*]')) AS m FROM a WHERE content_type = 'otlp-metrics+json')
    ), unnest(ds) AS u(d)
)
SELECT signal, payload_id, make_timestamp(t::BIGINT // 1000)::DATE AS date, make_timestamp(t::BIGINT // 1000) AS ts, name, resource FROM r
