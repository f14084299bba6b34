-- Failed spans without a failed call of their own, by the route of the request above them.
WITH RECURSIVE s AS (SELECT * FROM spans QUALIFY row_number() OVER (PARTITION BY span_id) = 1),
o AS (
    SELECT * FROM s WHERE has_error AND NOT EXISTS (
        SELECT 1 FROM s c WHERE c.has_error AND c.trace_id = s.trace_id AND c.parent_span_id = s.span_id AND c.span_id <> s.span_id)
),
up(origin, trace_id, span_id, parent) AS (
    SELECT span_id, trace_id, span_id, parent_span_id FROM o
    UNION
    SELECT up.origin, s.trace_id, s.span_id, s.parent_span_id FROM up JOIN s ON s.trace_id = up.trace_id AND s.span_id = up.parent
),
top AS (
    SELECT origin, up.span_id, r.service_name, r.attributes['http.route'] AS route
    FROM up JOIN s r ON r.span_id = up.span_id AND r.trace_id = up.trace_id
    WHERE NOT EXISTS (SELECT 1 FROM s p WHERE p.trace_id = up.trace_id AND p.span_id = up.parent)
)
SELECT top.service_name, top.route, o.service_name AS origin_service, o.name AS origin_name, count(*) AS failures,
       count(DISTINCT top.span_id) AS requests, min(o.ts) AS first_seen, max(o.ts) AS last_seen
FROM o LEFT JOIN top ON top.origin = o.span_id GROUP BY ALL
