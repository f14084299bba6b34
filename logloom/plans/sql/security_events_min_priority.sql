-- Security events at warning or above.
WITH r AS (
    SELECT record_id, ts, lower(trim(attributes['priority'])) AS priority, attributes['rule'] AS rule
    FROM log_records WHERE attributes['priority'] IS NOT NULL AND attributes['rule'] IS NOT NULL
)
SELECT record_id, ts, priority, rule FROM r
WHERE list_position(['emergency', 'alert', 'critical', 'error', 'warning', 'notice', 'informational', 'debug'], priority) BETWEEN 1 AND 5
