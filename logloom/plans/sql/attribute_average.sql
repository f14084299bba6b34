-- Hourly mean page timings by section; values that are not finite numbers are left out.
WITH s AS (SELECT DISTINCT ON (span_id) * FROM spans WHERE name = 'browser.page_load'),
v AS (
    SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS bucket, attributes['page.section'] AS section,
           TRY_CAST(trim(attributes['browser.navigation.dom_content_loaded_ms']) AS DOUBLE) AS a,
           TRY_CAST(trim(attributes['browser.navigation.dom_complete_ms']) AS DOUBLE) AS b,
           TRY_CAST(trim(attributes['browser.navigation.response_start_ms']) AS DOUBLE) AS c
    FROM s
)
SELECT bucket, section, avg(a) FILTER (WHERE isfinite(a)) AS dom_content_loaded_ms,
       avg(b) FILTER (WHERE isfinite(b)) AS dom_complete_ms, avg(c) FILTER (WHERE isfinite(c)) AS response_start_ms
FROM v GROUP BY ALL
