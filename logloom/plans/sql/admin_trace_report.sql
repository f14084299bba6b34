-- Trace dashboard of web-admin in long form: span lists, throughput, error volume and latency.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE service_name = 'web-admin'),
b AS (SELECT *, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket FROM s),
recent AS (SELECT * FROM s ORDER BY ts DESC, span_id LIMIT 100),
errs AS (SELECT * FROM s WHERE has_error ORDER BY ts DESC, span_id LIMIT 100),
slow AS (SELECT * FROM s WHERE duration_nano > 1000000000 ORDER BY ts DESC, span_id LIMIT 100),
tp AS (SELECT bucket, attributes['http.route'] AS g, count(*) AS n, count(*) / 60.0 AS v FROM b GROUP BY ALL),
tpk AS (SELECT g FROM tp GROUP BY g ORDER BY avg(n) DESC, g ASC NULLS LAST LIMIT 10),
ev AS (SELECT bucket, attributes['http.status_code'] AS g, count(*) AS n, count(*) / 60.0 AS v FROM b WHERE has_error GROUP BY ALL),
evk AS (SELECT g FROM ev GROUP BY g ORDER BY avg(n) DESC, g ASC NULLS LAST LIMIT 10),
lat AS (
    SELECT bucket, attributes['http.route'] AS g, quantile_cont(duration_nano::DOUBLE, 0.5) AS p50,
           quantile_cont(duration_nano::DOUBLE, 0.95) AS p95, quantile_cont(duration_nano::DOUBLE, 0.99) AS p99
    FROM b GROUP BY ALL
),
latk AS (SELECT g FROM lat GROUP BY g ORDER BY avg(p95) DESC, g ASC NULLS LAST LIMIT 10)
SELECT 'recent' AS panel, ts AS bucket, MAP {'span_id': span_id} AS groups, 'duration_nano' AS stat, duration_nano::DOUBLE AS value FROM recent
UNION ALL SELECT 'errors', ts, MAP {'span_id': span_id}, 'duration_nano', duration_nano::DOUBLE FROM errs
UNION ALL SELECT 'slow', ts, MAP {'span_id': span_id}, 'duration_nano', duration_nano::DOUBLE FROM slow
UNION ALL SELECT 'throughput', bucket, MAP {'http.route': tp.g}, 'rate', v FROM tp SEMI JOIN tpk ON tp.g IS NOT DISTINCT FROM tpk.g
UNION ALL SELECT 'error_volume', bucket, MAP {'http.status_code': ev.g}, 'rate', v FROM ev SEMI JOIN evk ON ev.g IS NOT DISTINCT FROM evk.g
UNION ALL SELECT 'latency', bucket, MAP {'http.route': lat.g}, unnest(['p50', 'p95', 'p99']), unnest([p50, p95, p99])
    FROM lat SEMI JOIN latk ON lat.g IS NOT DISTINCT FROM latk.g
