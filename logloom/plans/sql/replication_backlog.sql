-- Pending queue entries of telemetry replicas in the latest snapshot, with their paths.
WITH r AS (
    SELECT DISTINCT ON (database, table_name, replica_name) * FROM replica_status
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM replica_status) AND database LIKE 'telemetry%'
)
SELECT database, table_name, replica_name, node_name,
       zookeeper_path || '/replicas/' || replica_name || '/queue/' || node_name AS path
FROM (SELECT *, unnest(queue_entries) AS node_name FROM r)
