-- Incidents of three alert rules over five-minute buckets.
WITH rules(rule, metric, label, side, threshold, hold) AS (
    VALUES ('disk_low', 'k8s.node.filesystem.available', 'k8s.node.name', 'below', 3e10::DOUBLE, 2),
           ('memory_high', 'k8s.pod.memory.working_set', 'k8s.pod.name', 'above', 2e10::DOUBLE, 3),
           ('workers_busy', 'web_worker_inflight_requests', 'k8s.pod.name', 'above', 20::DOUBLE, 1)
),
d AS (
    SELECT DISTINCT metric_name, list_sort(map_entries(labels)) AS series, ts, value
    FROM scrape_samples WHERE lower(value::VARCHAR) <> 'nan'
),
m AS (SELECT metric_name, series, epoch_us(ts) // 300000000 AS b, avg(value) AS value FROM d GROUP BY ALL),
v AS (
    SELECT rule, side, threshold, hold, map_from_entries(series)[label] AS target, b, sum(value) AS value
    FROM m JOIN rules ON metric = metric_name GROUP BY ALL
),
x AS (
    SELECT *, b - row_number() OVER (PARTITION BY rule, target ORDER BY b) AS run
    FROM v WHERE CASE side WHEN 'above' THEN value > threshold ELSE value < threshold END
)
SELECT rule, target, make_timestamp(min(b) * 300000000) AS started, make_timestamp((min(b) + hold) * 300000000) AS fired,
       make_timestamp((max(b) + 1) * 300000000) AS ended, CASE side WHEN 'above' THEN max(value) ELSE min(value) END AS worst
FROM x GROUP BY rule, target, side, hold, run HAVING count(*) >= hold
