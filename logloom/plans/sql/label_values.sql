-- Node names seen on samples of cluster prod-1.
SELECT DISTINCT labels['k8s.node.name'] AS value
FROM metric_samples
WHERE labels['k8s.cluster.name'] = 'prod-1' AND labels['k8s.node.name'] IS NOT NULL
