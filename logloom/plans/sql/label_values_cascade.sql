-- Clusters, nodes of prod-1, and namespaces of prod-1.
SELECT DISTINCT 'cluster' AS picker, labels['k8s.cluster.name'] AS value
FROM scrape_samples WHERE metric_name = 'k8s.node.cpu.time' AND labels['k8s.cluster.name'] IS NOT NULL
UNION ALL
SELECT DISTINCT 'node', labels['k8s.node.name']
FROM scrape_samples
WHERE metric_name = 'k8s.node.cpu.time' AND labels['k8s.cluster.name'] = 'prod-1' AND labels['k8s.node.name'] IS NOT NULL
UNION ALL
SELECT DISTINCT 'namespace', labels['k8s.namespace.name']
FROM scrape_samples
WHERE metric_name = 'k8s.pod.cpu.time' AND labels['k8s.cluster.name'] = 'prod-1' AND labels['k8s.namespace.name'] IS NOT NULL
