-- Kube-state deployment and pod samples, with ClusterName copied to cluster.
SELECT seq, metric_name,
       CASE WHEN labels['ClusterName'] IS NULL THEN labels
            ELSE map_from_entries(list_append(list_filter(map_entries(labels), lambda e: e.key <> 'cluster'),
                                              {'key': 'cluster', 'value': labels['ClusterName']})) END AS labels
FROM metric_samples
WHERE regexp_full_match(coalesce(labels['job'], '') || ';' || metric_name, 'kube-state-metrics;kube_(deployment|pod)_.*')
