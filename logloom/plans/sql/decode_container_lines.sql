-- Container lines of either runtime format decoded to time, stream, partial flag and text.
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
)
SELECT source_id, seq, ts, stream, partial, text FROM t WHERE shaped AND stream IS NOT NULL AND ts IS NOT NULL
