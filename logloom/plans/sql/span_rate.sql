-- web-api spans per second by route per minute.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE service_name = 'web-api')
SELECT make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, attributes['http.route'] AS group_value,
       count(*) / 60.0 AS rate
FROM s GROUP BY ALL
