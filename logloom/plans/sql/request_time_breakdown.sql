-- Request time per service, route and component: every covered stretch between two ends of calls counts once.
WITH s AS (
    SELECT span_id, any_value(trace_id) AS trace_id, any_value(parent_span_id) AS parent, any_value(service_name) AS service_name,
           any_value(name) AS name, any_value(kind) AS kind, any_value(attributes)['http.route'] AS route,
           epoch_us(any_value(ts)) * 1000 AS a, epoch_us(any_value(ts)) * 1000 + any_value(duration_nano) AS b
    FROM spans GROUP BY span_id
),
r AS (SELECT * FROM s WHERE parent IS NULL AND kind = 'server'),
c AS (
    SELECT r.span_id, r.service_name, r.route, s.name AS component, greatest(r.a, least(s.a, r.b)) AS a, greatest(r.a, least(s.b, r.b)) AS b
    FROM r JOIN s ON s.trace_id = r.trace_id AND s.parent = r.span_id
),
k AS (SELECT span_id, service_name, route, component, a, b FROM c UNION ALL SELECT span_id, service_name, route, NULL, a, b FROM c),
e AS (SELECT DISTINCT span_id, component, unnest([a, b]) AS x FROM k),
g AS (SELECT span_id, component, x, lead(x) OVER (PARTITION BY span_id, component ORDER BY x) AS y FROM e),
covered AS (
    SELECT g.span_id, g.component, sum(g.y - g.x) AS ns FROM g
    WHERE g.y IS NOT NULL AND EXISTS (
        SELECT 1 FROM k WHERE k.span_id = g.span_id AND k.component IS NOT DISTINCT FROM g.component AND k.a <= g.x AND k.b >= g.y)
    GROUP BY ALL
),
parts AS (
    SELECT DISTINCT c.span_id, c.service_name, c.route, c.component, coalesce(v.ns, 0) AS ns
    FROM c LEFT JOIN covered v ON v.span_id = c.span_id AND v.component = c.component
    UNION ALL
    SELECT r.span_id, r.service_name, r.route, NULL, r.b - r.a - coalesce(v.ns, 0)
    FROM r LEFT JOIN covered v ON v.span_id = r.span_id AND v.component IS NULL
)
SELECT service_name, route, component, count(*) AS requests, sum(ns) / 1e6 AS time_ms FROM parts GROUP BY ALL
