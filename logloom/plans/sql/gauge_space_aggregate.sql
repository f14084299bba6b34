-- In-flight requests by worker_pid: each series' mean per 60 s bucket, summed across series.
WITH d AS (
    SELECT list_sort(map_entries(labels)) AS series, labels['worker_pid'] AS g, ts, value
    FROM metric_samples
    WHERE metric_name = 'web_worker_inflight_requests' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
m AS (
    SELECT series, g, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, avg(value) AS v
    FROM d GROUP BY ALL
)
SELECT bucket, g AS group_value, sum(v) AS value FROM m GROUP BY ALL
