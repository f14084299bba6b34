-- TLS secrets with no ready certificate of the same name in their namespace.
SELECT DISTINCT s.namespace, s.name FROM cluster_objects s
WHERE s.kind = 'Secret' AND s.secret_type = 'kubernetes.io/tls'
  AND NOT EXISTS (SELECT 1 FROM cluster_objects c WHERE c.kind = 'Certificate' AND c.ready
                  AND c.namespace = s.namespace AND c.name = s.name)
