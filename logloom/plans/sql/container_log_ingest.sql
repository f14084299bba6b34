-- Reassembled container records with file identity, pod metadata as of their time, and date.
WITH l AS (
    SELECT DISTINCT ON (source_id, seq) source_id, seq, line FROM raw_lines WHERE starts_with(tag, 'application.')
),
c AS (
    SELECT source_id, seq, line,
           starts_with(line, '{') AS isj,
           CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line->>'$.log' END AS jlog,
           CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line->>'$.stream' END AS jstream,
           CASE WHEN starts_with(line, '{') AND json_valid(line) THEN line->>'$.time' END AS jtime,
           regexp_matches(line, '(?s)^([^ ]+) ([^ ]+) ([PF]) (.*)\z') AS cri
    FROM l
),
f AS (
    SELECT source_id, seq,
           CASE WHEN isj THEN jtime WHEN cri THEN regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([PF]) (.*)\z', 1) END AS t,
           CASE WHEN isj THEN jstream WHEN cri THEN regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([PF]) (.*)\z', 2) END AS stream,
           CASE WHEN isj THEN NOT ends_with(jlog, chr(10)) WHEN cri THEN regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([PF]) (.*)\z', 3) = 'P' END AS partial,
           CASE WHEN isj THEN (CASE WHEN ends_with(jlog, chr(10)) THEN left(jlog, length(jlog) - 1) ELSE jlog END)
                WHEN cri THEN regexp_extract(line, '(?s)^([^ ]+) ([^ ]+) ([PF]) (.*)\z', 4) END AS text,
           (isj AND jlog IS NOT NULL) OR (NOT isj AND cri) AS shaped
    FROM c
),
t AS (
    SELECT *, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})')
                   THEN TRY_CAST(upper(t) AS TIMESTAMPTZ) END AS ts
    FROM f
),
d AS (SELECT source_id, seq, ts, stream, partial, text FROM t WHERE shaped AND stream IS NOT NULL AND ts IS NOT NULL),
g AS (
    SELECT *, coalesce(sum(CASE WHEN partial THEN 0 ELSE 1 END) OVER (
        PARTITION BY source_id, stream ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS grp
    FROM d
),
j AS (
    SELECT source_id, min(seq) AS seq, stream, arg_min(ts, seq) AS ts, count(*)::INT AS pieces, string_agg(text, '' ORDER BY seq) AS text
    FROM g GROUP BY source_id, stream, grp
),
r AS (
    SELECT *, sum(CASE WHEN regexp_matches(text, '^(User information:|\[\d{4}-\d{2}-\d{2}|-{14})') THEN 1 ELSE 0 END) OVER (
        PARTITION BY source_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
    FROM j
),
m AS (
    SELECT source_id, min(seq) AS seq, arg_min(ts, seq) AS ts, arg_min(stream, seq) AS stream, count(*)::INT AS line_count,
           string_agg(text, chr(10) ORDER BY seq) AS body
    FROM r GROUP BY source_id, rec
),
n AS (
    SELECT m.*,
           CASE WHEN regexp_matches(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$')
                THEN regexp_extract(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$', 2) END AS namespace,
           CASE WHEN regexp_matches(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$')
                THEN regexp_extract(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$', 1) END AS pod,
           CASE WHEN regexp_matches(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$')
                THEN regexp_extract(source_id, '^/var/log/containers/([^_/]+)_([^_/]+)_([^/]*)-([^-/]*)\.log$', 3) END AS container
    FROM m
),
e AS (
    SELECT n.*, p.node, p.cluster, p.labels
    FROM n LEFT JOIN pods p ON p.namespace = n.namespace AND p.pod = n.pod AND n.ts >= p.valid_from
                           AND (p.valid_to IS NULL OR n.ts < p.valid_to)
    QUALIFY row_number() OVER (PARTITION BY n.source_id, n.seq ORDER BY p.valid_from DESC, p.pod_uid) = 1
)
SELECT source_id, seq, ts, CAST(ts AS DATE) AS date, namespace, pod, container, node, cluster, labels, stream, line_count, body FROM e
