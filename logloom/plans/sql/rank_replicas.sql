-- Telemetry replicas of the latest snapshot ranked by queue size, then delay.
WITH r AS (
    SELECT DISTINCT ON (database, table_name, replica_name) * FROM replica_status
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM replica_status) AND database LIKE 'telemetry%'
)
SELECT row_number() OVER (ORDER BY queue_size DESC, absolute_delay DESC, database, table_name, replica_name)::INT AS rank,
       database, table_name, replica_name, queue_size, absolute_delay, is_readonly::INT AS is_readonly
FROM r
