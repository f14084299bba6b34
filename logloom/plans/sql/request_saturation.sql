-- Percent of request capacity in use per minute: 100 x summed in-flight over mean capacity.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, value FROM metric_samples
    WHERE metric_name IN ('web_worker_inflight_requests', 'web_worker_capacity') AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY metric_name, series, ts, value ORDER BY seq) = 1
),
m AS (SELECT metric_name, series, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM d GROUP BY ALL),
a AS (SELECT b, sum(v) AS v FROM m WHERE metric_name = 'web_worker_inflight_requests' GROUP BY b),
c AS (SELECT b, avg(v) AS v FROM m WHERE metric_name = 'web_worker_capacity' GROUP BY b)
SELECT make_timestamp(a.b * 60000000) AS bucket, a.v * 100.0 / nullif(c.v, 0) AS value FROM a JOIN c USING (b)
