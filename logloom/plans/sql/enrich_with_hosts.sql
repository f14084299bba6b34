-- Node samples with the instance, zone and cluster of the host of the same name.
SELECT m.seq, m.labels['k8s.node.name'] AS node, h.instance_id, h.zone, h.cluster AS host_cluster
FROM metric_samples m LEFT JOIN hosts h ON h.host = m.labels['k8s.node.name']
WHERE m.labels['k8s.node.name'] IS NOT NULL
