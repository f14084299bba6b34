-- Requests, failures and p95 of duration in the hour before and after each rollout.
WITH s AS (
    SELECT span_id, any_value(service_name) AS service_name, any_value(ts) AS ts, any_value(duration_nano) AS d, any_value(has_error) AS e,
           any_value(parent_span_id) AS parent
    FROM spans GROUP BY span_id
),
names AS (SELECT DISTINCT service_name FROM spans),
o AS (
    SELECT DISTINCT ts, attributes['k8s.object.name'] AS object FROM log_records
    WHERE ts IS NOT NULL AND attributes['k8s.event.reason'] = 'ScalingReplicaSet'
),
r AS (
    SELECT DISTINCT n.service_name, o.ts FROM o JOIN names n ON o.object = n.service_name OR starts_with(o.object, n.service_name || '-')
    QUALIFY row_number() OVER (PARTITION BY o.ts, o.object ORDER BY length(n.service_name) DESC) = 1
),
b AS (
    SELECT r.service_name, r.ts, count(*) AS n, count(*) FILTER (s.e) AS e, quantile_cont(s.d::DOUBLE, 0.95) AS p
    FROM r JOIN s ON s.service_name = r.service_name AND s.parent IS NULL AND s.ts >= r.ts - INTERVAL 1 HOUR AND s.ts < r.ts GROUP BY ALL
),
a AS (
    SELECT r.service_name, r.ts, count(*) AS n, count(*) FILTER (s.e) AS e, quantile_cont(s.d::DOUBLE, 0.95) AS p
    FROM r JOIN s ON s.service_name = r.service_name AND s.parent IS NULL AND s.ts >= r.ts AND s.ts < r.ts + INTERVAL 1 HOUR GROUP BY ALL
)
SELECT r.service_name, r.ts, coalesce(b.n, 0) AS requests_before, coalesce(b.e, 0) AS errors_before, b.p AS p95_before,
       coalesce(a.n, 0) AS requests_after, coalesce(a.e, 0) AS errors_after, a.p AS p95_after
FROM r LEFT JOIN b ON b.service_name = r.service_name AND b.ts = r.ts LEFT JOIN a ON a.service_name = r.service_name AND a.ts = r.ts
