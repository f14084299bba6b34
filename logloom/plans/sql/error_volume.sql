-- Failed web-api spans per second by status code per minute, for the ten codes with the most per minute on average.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE service_name = 'web-api' AND has_error),
e AS (
    SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, attributes['http.status_code'] AS status_code,
           count(*) AS n, count(*) / 60.0 AS rate
    FROM s GROUP BY ALL
),
k AS (SELECT status_code FROM e GROUP BY status_code ORDER BY avg(n) DESC, status_code ASC NULLS LAST LIMIT 10)
SELECT bucket, e.status_code, rate FROM e SEMI JOIN k ON e.status_code IS NOT DISTINCT FROM k.status_code
