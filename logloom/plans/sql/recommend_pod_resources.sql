-- Percentiles of the CPU and memory use of each workload's pods.
WITH s AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, value, min(seq) AS seq, labels['k8s.cluster.name'] AS cluster,
           labels['k8s.namespace.name'] AS namespace, labels['k8s.pod.name'] AS pod,
           coalesce(labels['k8s.daemonset.name'], labels['k8s.statefulset.name'], labels['k8s.deployment.name']) AS workload
    FROM scrape_samples
    WHERE metric_name IN ('k8s.pod.cpu.time', 'k8s.pod.memory.working_set') AND lower(value::VARCHAR) <> 'nan'
    GROUP BY ALL
),
p AS (
    SELECT *, lag(value) OVER w AS prev, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS elapsed
    FROM s WHERE metric_name = 'k8s.pod.cpu.time' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
u AS (
    SELECT cluster, namespace, workload, NULL AS pod, CASE WHEN value < prev THEN value ELSE value - prev END / elapsed AS cpu, NULL AS memory
    FROM p WHERE elapsed > 0
    UNION ALL
    SELECT cluster, namespace, workload, NULL, NULL, max(value) FROM s WHERE metric_name = 'k8s.pod.memory.working_set'
    GROUP BY cluster, namespace, workload, series, epoch_us(ts) // 86400000000
    UNION ALL
    SELECT cluster, namespace, workload, pod, NULL, NULL FROM s
)
SELECT cluster, namespace, workload, count(DISTINCT pod) AS pods,
       quantile_cont(cpu, 0.5) AS cpu_lower, quantile_cont(cpu, 0.9) AS cpu_target, quantile_cont(cpu, 0.95) AS cpu_upper,
       quantile_cont(memory, 0.5) AS memory_lower, quantile_cont(memory, 0.9) AS memory_target, quantile_cont(memory, 0.95) AS memory_upper
FROM u GROUP BY ALL
