-- The 20 page paths with the most page loads, with p50 and p95 load time in ms.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE name = 'browser.page_load')
SELECT attributes['page.path'] AS path, count(*) AS count,
       quantile_cont(duration_nano / 1000000.0, 0.5) AS p50_ms, quantile_cont(duration_nano / 1000000.0, 0.95) AS p95_ms
FROM s GROUP BY 1 ORDER BY count DESC, path ASC NULLS LAST LIMIT 20
