-- Delayed statistics: per spec with a read delay, the newest period in the window before the delay, stamped 2026-03-09.
WITH sp AS (
    SELECT spec_id, namespace, metric_name, coalesce(dimensions, []) AS dims, coalesce(period_s, 60)::BIGINT AS period_s,
           epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - delay_s::BIGINT * 1000000 AS end_us,
           epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - (delay_s::BIGINT + coalesce(range_s, period_s, 60)::BIGINT) * 1000000 AS start_us,
           CASE WHEN len(coalesce(statistics, [])) > 0 THEN statistics
                ELSE ['Average', 'Maximum', 'Minimum', 'Sum', 'SampleCount'] END AS wanted
    FROM metric_specs WHERE delay_s IS NOT NULL
),
j AS (
    SELECT sp.spec_id, sp.period_s, sp.wanted, sp.start_us, sp.end_us, list_sort(map_entries(s.labels)) AS series, s.ts, s.seq, s.value,
           list_sort(list_filter(map_entries(s.labels), lambda e: list_contains(sp.dims, e.key))) AS dim_entries
    FROM metric_samples s JOIN sp ON s.metric_name = sp.metric_name AND s.labels['namespace'] = sp.namespace
    WHERE lower(s.value::VARCHAR) <> 'nan' AND len(list_filter(sp.dims, lambda k: NOT map_contains(s.labels, k))) = 0
),
d AS (SELECT * FROM j WHERE epoch_us(ts) >= start_us AND epoch_us(ts) < end_us QUALIFY row_number() OVER (PARTITION BY spec_id, series, ts, value ORDER BY seq) = 1),
g AS (
    SELECT spec_id, dim_entries, (epoch_us(ts) // (period_s * 1000000)) * (period_s * 1000000) AS p, wanted, list(value) AS vs
    FROM d GROUP BY ALL
),
u AS (SELECT spec_id, dim_entries, p, vs, list_sort(vs) AS xs, unnest(wanted) AS statistic FROM g),
q AS (SELECT *, (len(xs) - 1) * (TRY_CAST(substr(statistic, 2) AS DOUBLE) / 100) AS h FROM u),
v AS (
    SELECT spec_id, dim_entries, p, statistic,
       CASE statistic
           WHEN 'Average' THEN list_avg(vs) WHEN 'Maximum' THEN list_max(vs) WHEN 'Minimum' THEN list_min(vs)
           WHEN 'Sum' THEN list_sum(vs) WHEN 'SampleCount' THEN len(vs)::DOUBLE
           ELSE xs[floor(h)::INT + 1] + (h - floor(h)) * (xs[least(floor(h)::INT + 2, len(xs))] - xs[floor(h)::INT + 1]) END AS value
FROM q
    WHERE statistic IN ('Average', 'Maximum', 'Minimum', 'Sum', 'SampleCount') OR regexp_full_match(statistic, 'p[0-9]+(\.[0-9]+)?')
)
SELECT spec_id, map_from_entries(dim_entries) AS dimensions, statistic, TIMESTAMPTZ '2026-03-09 00:00:00+00' AS ts,
       arg_max(value, p) AS value
FROM v GROUP BY spec_id, dim_entries, statistic
