-- Telemetry tables with any unhealthy replica in the latest snapshot.
SELECT DISTINCT database, table_name FROM replica_status
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM replica_status) AND database LIKE 'telemetry%'
  AND (queue_size > 0 OR absolute_delay > 0 OR is_readonly = 1 OR coalesce(last_exception, '') <> '')
