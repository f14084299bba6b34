-- Log records within five places of a traceback in their file.
WITH d AS (
    SELECT * FROM log_records
    QUALIFY row_number() OVER (
        PARTITION BY ts, observed_ts, source_id, seq, severity, body, list_sort(map_entries(attributes)), list_sort(map_entries(resource))
        ORDER BY record_id) = 1
),
p AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY seq, record_id) AS place,
           contains(body, 'Traceback (most recent call last):') AS hit
    FROM d
),
n AS (
    SELECT *, least(
        place - max(CASE WHEN hit THEN place END) OVER (PARTITION BY source_id ORDER BY place ROWS UNBOUNDED PRECEDING),
        min(CASE WHEN hit THEN place END) OVER (PARTITION BY source_id ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - place
    ) AS distance
    FROM p
)
SELECT record_id, source_id, seq, ts, body, distance FROM n WHERE distance <= 5
