-- Browser page-load dashboard in long form.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE name = 'browser.page_load'),
b AS (
    SELECT *, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, attributes['page.section'] AS section,
           TRY_CAST(trim(attributes['browser.navigation.dom_content_loaded_ms']) AS DOUBLE) AS dcl,
           TRY_CAST(trim(attributes['browser.navigation.dom_complete_ms']) AS DOUBLE) AS dc,
           TRY_CAST(trim(attributes['browser.navigation.response_start_ms']) AS DOUBLE) AS rs
    FROM s
),
t AS (
    SELECT bucket, section, avg(dcl) FILTER (WHERE isfinite(dcl)) AS dcl, avg(dc) FILTER (WHERE isfinite(dc)) AS dc,
           avg(rs) FILTER (WHERE isfinite(rs)) AS rs
    FROM b GROUP BY ALL
),
d AS (
    SELECT bucket, quantile_cont(duration_nano::DOUBLE, 0.5) AS p50, quantile_cont(duration_nano::DOUBLE, 0.95) AS p95,
           quantile_cont(duration_nano::DOUBLE, 0.99) AS p99
    FROM b GROUP BY bucket
),
p AS (
    SELECT attributes['page.path'] AS path, count(*) AS n, quantile_cont(duration_nano / 1000000.0, 0.5) AS p50_ms,
           quantile_cont(duration_nano / 1000000.0, 0.95) AS p95_ms
    FROM s GROUP BY 1 ORDER BY n DESC, path ASC NULLS LAST LIMIT 20
)
SELECT 'volume' AS panel, bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'count' AS stat, count(*)::DOUBLE AS value FROM b GROUP BY bucket
UNION ALL SELECT 'duration', bucket, MAP {}::MAP(VARCHAR, VARCHAR), unnest(['p50', 'p95', 'p99']), unnest([p50, p95, p99]) FROM d
UNION ALL SELECT 'p95_by_section', bucket, MAP {'page.section': section}, 'p95', quantile_cont(duration_nano::DOUBLE, 0.95) FROM b GROUP BY bucket, section
UNION ALL SELECT 'by_navigation', bucket, MAP {'browser.navigation.type': attributes['browser.navigation.type']}, 'count', count(*)::DOUBLE
    FROM b GROUP BY bucket, attributes['browser.navigation.type']
UNION ALL SELECT 'dom_timings', bucket, MAP {'page.section': section}, unnest(['dom_content_loaded_ms', 'dom_complete_ms']), unnest([dcl, dc]) FROM t
UNION ALL SELECT 'first_byte', bucket, MAP {'page.section': section}, 'response_start_ms', rs FROM t
UNION ALL SELECT 'paths', NULL::TIMESTAMP, MAP {'page.path': path}, unnest(['count', 'p50_ms', 'p95_ms']), unnest([n::DOUBLE, p50_ms, p95_ms]) FROM p
