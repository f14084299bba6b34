-- Samples of distinct, readable metric batches; histograms become .sum and .count series.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, body FROM payloads WHERE content_type = 'otlp-metrics+json'),
v AS (
    SELECT payload_id, json_transform(body, '{"resourceMetrics": [{"scopeMetrics": [{"metrics": [{"name": "VARCHAR",
        "gauge": {"dataPoints": [{"attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}], "timeUnixNano": "VARCHAR", "asDouble": "VARCHAR", "asInt": "VARCHAR"}]},
        "sum": {"isMonotonic": "BOOLEAN", "aggregationTemporality": "INTEGER", "dataPoints": [{"attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}], "timeUnixNano": "VARCHAR", "asDouble": "VARCHAR", "asInt": "VARCHAR"}]},
        "histogram": {"aggregationTemporality": "INTEGER", "dataPoints": [{"attributes": [{"key": "VARCHAR", "value": {"stringValue": "VARCHAR"}}], "timeUnixNano": "VARCHAR", "count": "VARCHAR", "sum": "VARCHAR"}]}}]}]}]}') AS d
    FROM p WHERE json_valid(body)
),
rm AS (SELECT payload_id, unnest(d.resourceMetrics) AS rm FROM v),
sm AS (SELECT payload_id, unnest(rm.scopeMetrics) AS sm FROM rm),
m AS (SELECT payload_id, unnest(sm.metrics) AS m FROM sm),
pts AS (
    SELECT payload_id, m.name AS name, unnest(m.gauge.dataPoints) AS pt, NULL::VARCHAR AS temporality, 'value' AS part FROM m
    UNION ALL
    SELECT payload_id, m.name, unnest(m.sum.dataPoints),
           CASE WHEN m.sum.isMonotonic THEN CASE m.sum.aggregationTemporality WHEN 2 THEN 'cumulative' WHEN 1 THEN 'delta' END END, 'value' FROM m
    UNION ALL
    SELECT payload_id, m.name, unnest(m.histogram.dataPoints),
           CASE m.histogram.aggregationTemporality WHEN 2 THEN 'cumulative' WHEN 1 THEN 'delta' END, 'hist' FROM m
),
h AS (
    SELECT payload_id, name, pt, temporality, part, unnest(CASE WHEN part = 'hist' THEN ['.sum', '.count'] ELSE [''] END) AS suffix FROM pts
)
SELECT payload_id, make_timestamp(TRY_CAST(pt.timeUnixNano AS BIGINT) // 1000) AS ts, name || suffix AS metric_name,
       map_from_entries(list_transform(list_filter(coalesce(pt.attributes, []), lambda a: a.key IS NOT NULL AND a.value.stringValue IS NOT NULL),
                                       lambda a: {'key': a.key, 'value': a.value.stringValue})) AS labels,
       CASE suffix WHEN '.sum' THEN TRY_CAST(pt.sum AS DOUBLE) WHEN '.count' THEN TRY_CAST(pt.count AS DOUBLE)
            ELSE coalesce(TRY_CAST(pt.asDouble AS DOUBLE), TRY_CAST(pt.asInt AS DOUBLE)) END AS value,
       temporality
FROM h
