-- Daily p50/p95/p99 of web-api span duration per route, for the ten routes with the highest mean p95.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE service_name = 'web-api'),
g AS (
    SELECT make_timestamp((epoch_us(ts) // 86400000000) * 86400000000) AS bucket, attributes['http.route'] AS route,
           quantile_cont(duration_nano::DOUBLE, 0.5) AS p50, quantile_cont(duration_nano::DOUBLE, 0.95) AS p95,
           quantile_cont(duration_nano::DOUBLE, 0.99) AS p99
    FROM s GROUP BY ALL
),
r AS (SELECT route, avg(p95) AS score FROM g GROUP BY route ORDER BY score DESC, route ASC NULLS LAST LIMIT 10)
SELECT g.bucket, g.route, g.p50, g.p95, g.p99 FROM g JOIN r ON g.route IS NOT DISTINCT FROM r.route
