-- Failed API requests with a known route that took 50 ms or more, each span once.
SELECT DISTINCT
    ts,
    span_id,
    coalesce(attributes['http.route'], resource['http.route']) AS route,
    TRY_CAST(coalesce(attributes['http.status_code'], resource['http.status_code']) AS INTEGER) AS status_code,
    duration_nano
FROM spans
WHERE service_name = 'web-api' AND has_error AND duration_nano >= 50000000
  AND coalesce(attributes['http.route'], resource['http.route']) IS NOT NULL
  AND ts >= TIMESTAMP '2026-03-02' AND ts < TIMESTAMP '2026-03-09'
