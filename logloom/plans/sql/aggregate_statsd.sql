-- StatsD samples rolled into 60 s periods by name, kind and tags.
WITH p AS (SELECT DISTINCT ON (payload_id) payload_id, received_at, body FROM payloads WHERE content_type = 'statsd'),
l AS (
    SELECT payload_id, received_at, unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM p
),
x AS (
    SELECT payload_id, line_no, received_at, line,
           regexp_extract(line, '^([^:|]+):([^|]*)\|(c|g|ms)(?:\|@([^|]+))?(?:\|#(.*))?$', ['name', 'value', 'kind', 'rate', 'tags']) AS f
    FROM l WHERE regexp_matches(line, '^([^:|]+):([^|]*)\|(c|g|ms)(?:\|@([^|]+))?(?:\|#(.*))?$')
),
y AS (
    SELECT payload_id, line_no::INT AS line_no, received_at AS ts, f.name AS name, TRY_CAST(f.value AS DOUBLE) AS value, f.kind AS kind,
           CASE WHEN f.rate = '' THEN 1.0 ELSE TRY_CAST(f.rate AS DOUBLE) END AS sample_rate,
           map_from_entries(list_transform(list_filter(string_split(f.tags, ','), lambda t: length(t) > 0),
                            lambda t: {'key': split_part(t, ':', 1),
                                       'value': CASE WHEN contains(t, ':') THEN substr(t, strpos(t, ':') + 1) END})) AS tags
    FROM x
),
s AS (SELECT * FROM y WHERE value IS NOT NULL AND NOT isnan(value) AND sample_rate > 0),
g AS (
    SELECT name, kind, list_sort(map_entries(tags)) AS tg, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket,
           count(*) AS count, sum(value / sample_rate) AS scaled, arg_max(value, (ts, payload_id, line_no)) AS last,
           sum(value) AS s, min(value) AS mn, max(value) AS mx
    FROM s GROUP BY ALL
)
SELECT name, kind, map_from_entries(tg) AS tags, bucket,
       CASE kind WHEN 'c' THEN scaled WHEN 'g' THEN last END AS value, count,
       CASE WHEN kind = 'ms' THEN s END AS sum, CASE WHEN kind = 'ms' THEN mn END AS min, CASE WHEN kind = 'ms' THEN mx END AS max
FROM g
