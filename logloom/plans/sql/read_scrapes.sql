-- Samples of saved exposition-format scrapes, with job 'scrape'; unreadable lines are skipped.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, received_at, body FROM payloads WHERE content_type = 'prometheus-text'),
l AS (
    SELECT payload_id, received_at, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM p
),
x AS (
    SELECT payload_id, received_at, line_no::INT AS line_no,
           regexp_extract(line, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?)\})? +(\S+)(?: +(-?\d+))? *$',
                          ['name', 'block', 'value', 'stamp']) AS f
    FROM l
    WHERE length(trim(line)) > 0 AND NOT starts_with(ltrim(line), '#')
      AND regexp_matches(line, '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{((?:[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*"(?:,[a-zA-Z_][a-zA-Z0-9_]*="(?:[^"\\]|\\.)*")*,?)?)\})? +(\S+)(?: +(-?\d+))? *$')
),
y AS (
    SELECT payload_id, line_no, received_at, f.name AS metric_name, TRY_CAST(f.value AS DOUBLE) AS value, f.stamp AS stamp,
           list_zip(regexp_extract_all(f.block, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 1),
                    regexp_extract_all(f.block, '([a-zA-Z_][a-zA-Z0-9_]*)="((?:[^"\\]|\\.)*)"', 2)) AS pairs
    FROM x
)
SELECT payload_id, line_no,
       CASE WHEN stamp <> '' THEN make_timestamp(TRY_CAST(stamp AS BIGINT) * 1000) ELSE received_at END AS ts,
       metric_name,
       map_from_entries(list_append(list_transform(list_filter(pairs, lambda q: q[1] <> 'job'),
                                                   lambda q: {'key': q[1], 'value': regexp_replace(q[2], '\\(["\\])', '\1', 'g')}),
                                    {'key': 'job', 'value': 'scrape'})) AS labels,
       value
FROM y WHERE value IS NOT NULL
