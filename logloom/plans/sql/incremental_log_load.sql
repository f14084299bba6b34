-- Every distinct record once, under its smallest id, with its own date and the day it arrived.
-- A map that holds a key twice counts with its last value.
WITH first AS (
    SELECT min(record_id) AS record_id FROM log_records
    GROUP BY ts, observed_ts, source_id, seq, severity, body, list_sort(map_entries(attributes)), list_sort(map_entries(resource))
),
e AS (
    SELECT * EXCLUDE (attributes, resource), map_entries(attributes) AS a, map_entries(resource) AS r
    FROM log_records SEMI JOIN first USING (record_id)
)
SELECT record_id, CAST(coalesce(ts, observed_ts) AS DATE) AS date, CAST(observed_ts AS DATE) AS loaded_on,
       ts, observed_ts, source_id, seq, severity, body,
       map_from_entries(list_filter(a, lambda e, i: NOT list_contains(list_transform(a[i + 1:], lambda x: x.key), e.key))) AS attributes,
       map_from_entries(list_filter(r, lambda e, i: NOT list_contains(list_transform(r[i + 1:], lambda x: x.key), e.key))) AS resource
FROM e
