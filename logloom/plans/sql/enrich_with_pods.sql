-- Pod incarnation of each workload record as of its time.
WITH r AS (
    SELECT record_id, ts, resource['k8s.namespace.name'] AS ns, resource['k8s.pod.name'] AS pod FROM log_records
    WHERE resource['k8s.namespace.name'] IS NOT NULL AND resource['k8s.pod.name'] IS NOT NULL
)
SELECT r.record_id, p.pod_uid, p.node, p.cluster, p.labels, p.annotations
FROM r LEFT JOIN pods p
  ON p.namespace = r.ns AND p.pod = r.pod AND r.ts >= p.valid_from AND (p.valid_to IS NULL OR r.ts < p.valid_to)
QUALIFY row_number() OVER (PARTITION BY r.record_id ORDER BY p.valid_from DESC, p.pod_uid ASC) = 1
