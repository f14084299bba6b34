-- Free space of each volume along its least-squares line, and the days until it reaches zero.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, value, max(seq) AS seq, labels['k8s.cluster.name'] AS cluster,
           labels['k8s.namespace.name'] AS namespace, labels['k8s.persistentvolumeclaim.name'] AS claim,
           (epoch_us(ts) - 1772409600000000) / 86400e6 AS day
    FROM scrape_samples
    WHERE metric_name IN ('k8s.volume.available', 'k8s.volume.capacity')
      AND labels['k8s.volume.type'] = 'persistentVolumeClaim' AND lower(value::VARCHAR) <> 'nan'
    GROUP BY ALL
),
a AS (
    SELECT cluster, namespace, claim, arg_max(value, (ts, seq)) AS available, max(day) AS last_day, avg(day) AS mean_day, avg(value) AS mean_value,
           CASE WHEN count(DISTINCT ts) > 1 THEN regr_slope(value, day) END AS slope
    FROM d WHERE metric_name = 'k8s.volume.available' GROUP BY ALL
),
c AS (SELECT cluster, namespace, claim, arg_max(value, (ts, seq)) AS capacity FROM d WHERE metric_name = 'k8s.volume.capacity' GROUP BY ALL),
v AS (SELECT DISTINCT cluster, namespace, claim FROM d)
SELECT v.cluster, v.namespace, v.claim, available, capacity, round(slope) AS daily_change,
       CASE WHEN round(slope) < 0 THEN greatest(mean_value + slope * (last_day - mean_day), 0) / -round(slope) END AS days_left
FROM v
LEFT JOIN a ON (v.cluster, v.namespace, v.claim) IS NOT DISTINCT FROM (a.cluster, a.namespace, a.claim)
LEFT JOIN c ON (v.cluster, v.namespace, v.claim) IS NOT DISTINCT FROM (c.cluster, c.namespace, c.claim)
